-- Each encounter's charges for services and drugs against what was billed.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC),
transactions AS (SELECT DISTINCT ON (transaction_id) * FROM billing_transactions ORDER BY polled_at DESC),
lines AS (SELECT *, unnest(d.drug_lines) AS l FROM (SELECT *, unnest(dispenses) AS d FROM prescriptions)),
services AS (
    SELECT patient_id, admission_id, count(*) AS service_rows, sum(tariff) AS service_sum
    FROM latest_orders
    WHERE status IN ('new', 'normal')
    GROUP BY ALL
),
drugs AS (
    SELECT
        patient_id, admission_id, count(*) AS drug_rows,
        sum(if(d.return_ind = '1', -l.total_price, l.total_price)) AS drug_sum
    FROM lines
    WHERE status = 'final' AND d.status = 'normal'
    GROUP BY ALL
),
bills AS (
    SELECT patient_id, admission_id, count(*) AS billed_rows, sum(amount) AS billed_sum
    FROM transactions
    WHERE status = 'normal' AND bill_status = 'final'
    GROUP BY ALL
)
SELECT
    patient_id, admission_id,
    coalesce(service_sum, 0)::DECIMAL(30, 2) AS service_amount,
    coalesce(drug_sum, 0)::DECIMAL(38, 4) AS drug_amount,
    coalesce(billed_sum, 0)::DECIMAL(30, 2) AS billed_amount,
    (billed_amount - service_amount - drug_amount)::DECIMAL(38, 4) AS difference,
    CASE
        WHEN billed_rows IS NULL THEN 'unbilled'
        WHEN service_rows IS NULL AND drug_rows IS NULL THEN 'no_charges'
        WHEN difference > -1 AND difference < 1 THEN 'balanced'
        ELSE 'differs'
    END AS finding
FROM services FULL JOIN drugs USING (patient_id, admission_id) FULL JOIN bills USING (patient_id, admission_id)
WHERE patient_id IS NOT NULL AND admission_id <> 0
