WITH closes(close_date) AS (
    VALUES (DATE '2024-02-01'), (DATE '2024-03-01'), (DATE '2024-04-01')
), seen AS (
    FROM service_orders JOIN closes ON polled_at::DATE <= close_date
    QUALIFY row_number() OVER (PARTITION BY close_date, order_id ORDER BY polled_at DESC) = 1
), due AS (
    SELECT close_date, order_id, line.role_no, line.employee_id,
           date_trunc('month', line.verified_at)::DATE AS pay_month, line.fee
    FROM (SELECT close_date, order_id, unnest(mart_lines) AS line FROM seen WHERE status IN ('new', 'normal'))
    WHERE line.status != 'nullified' AND line.employee_id IS NOT NULL AND line.verified_at < close_date
), balances AS (
    SELECT *, coalesce(fee, 0)::DECIMAL(15, 2) AS balance,
           coalesce(lag(fee) OVER (PARTITION BY order_id, role_no, employee_id, pay_month ORDER BY close_date), 0)
               AS previous
    FROM (SELECT DISTINCT closes.close_date, order_id, role_no, employee_id, pay_month FROM due, closes)
    LEFT JOIN due USING (close_date, order_id, role_no, employee_id, pay_month)
)
SELECT close_date, order_id, role_no, employee_id, pay_month,
       CASE WHEN pay_month + INTERVAL 1 MONTH = close_date THEN 'regular' WHEN previous = 0 THEN 'late'
            WHEN balance = 0 THEN 'reversal' ELSE 'correction' END AS entry_type,
       (balance - previous)::DECIMAL(30, 2) AS amount, balance
FROM balances
WHERE balance != previous
