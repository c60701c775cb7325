-- The charges of each day's uninsured inpatients in the first quarter of 2024.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC),
transactions AS (SELECT DISTINCT ON (transaction_id) * FROM billing_transactions ORDER BY polled_at DESC),
days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS day),
census AS (
    SELECT day AS report_date, patient_id, admission_id
    FROM encounters JOIN days ON admitted_at::DATE <= day
    WHERE admission_type = 'inpatient' AND payplan_id <> 71
        AND (discharged_at IS NULL OR discharged_at::DATE > day
            OR admitted_at::DATE = day AND discharged_at::DATE = day)
),
shares AS (
    SELECT
        patient_id, admission_id, d.order_id,
        coalesce(try_cast(regexp_extract(d.payor_pay, '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(38, 10)), 0) AS payer,
        coalesce(try_cast(regexp_extract(d.patient_pay, '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(38, 10)), 0) AS own
    FROM (SELECT patient_id, admission_id, unnest(dispenses) AS d FROM prescriptions)
),
charges AS (
    SELECT
        o.patient_id, o.admission_id, o.order_id,
        if(c.obj_id LIKE 'MSRV%', 'akomodasi', coalesce(c.claim_group, 'prosedur_non_bedah')) AS claim_group,
        o.tariff::DECIMAL(30, 2) AS amount,
        (SELECT max(bill_total) FROM transactions t WHERE t.billing_id = o.billing_id) AS bill_total,
        if(o.payplan_id = 8, 'pribadi', 'perusahaan') AS guarantor
    FROM latest_orders o LEFT JOIN catalog_objects c ON c.obj_id = o.obj_id
    WHERE o.status NOT IN ('nullified', 'cancelled')
    UNION ALL
    SELECT patient_id, admission_id, order_id, 'obat', round(if(payer = 0, own, payer), 2)::DECIMAL(30, 2), NULL, NULL
    FROM shares
),
filled AS (
    SELECT * REPLACE (
        coalesce(bill_total, first_value(bill_total IGNORE NULLS) OVER encounter) AS bill_total,
        coalesce(guarantor, first_value(guarantor IGNORE NULLS) OVER encounter) AS guarantor
    )
    FROM charges
    WINDOW encounter AS (
        PARTITION BY patient_id, admission_id ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT * FROM census LEFT JOIN filled USING (patient_id, admission_id)
