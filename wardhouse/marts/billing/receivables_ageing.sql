-- Per day, company and age: the unpaid corporate transactions, by each one's latest poll up to that day.
WITH days AS (SELECT DATE '2024-01-01' + offset_days::INT AS report_date FROM range(92) AS offsets(offset_days)),
known AS (
    SELECT DISTINCT ON (report_date, transaction_id) *, report_date - final_at::DATE AS age
    FROM days JOIN billing_transactions ON polled_at::DATE <= report_date
    ORDER BY polled_at DESC
)
SELECT
    report_date,
    coalesce(company_id, 0) AS company_id,
    CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age > 60 THEN 'over 60' ELSE 'unknown' END
        AS age_band,
    count(*) AS open_count,
    coalesce(sum(amount), 0)::DECIMAL(30, 2) AS open_amount,
    coalesce(sum(amount) FILTER (invoice_id IS NULL), 0)::DECIMAL(30, 2) AS uninvoiced_amount
FROM known
WHERE ledger = 'his' AND payplan_id = 17 AND status = 'normal' AND bill_status = 'final' AND payment_id IS NULL
GROUP BY 1, 2, 3
