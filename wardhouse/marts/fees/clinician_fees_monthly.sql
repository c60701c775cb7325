-- Known clinicians' fees per month: by system, paid, and paid but missing from the incentive mart.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC),
fees AS (
    SELECT
        s.employee_id, order_id, paid,
        date_trunc('month', ordered_at)::DATE AS month_start,
        coalesce(r.tariff - r.discount, 0) AS fee,
        list_contains([m.role_no FOR m IN mart_lines], r.role_no) AS in_mart
    FROM (SELECT *, unnest(order_roles) AS r FROM latest_orders) o
    JOIN staff s ON s.employee_id::VARCHAR = if(order_id LIKE '00%', split(r.performer, '.')[2], r.employee_id::VARCHAR)
    WHERE o.status IN ('new', 'normal') AND ordered_at IS NOT NULL
)
SELECT
    employee_id, month_start,
    count(DISTINCT order_id) AS order_count,
    sum(if(order_id LIKE '00%', fee, 0))::DECIMAL(30, 2) AS ehr_fee,
    sum(if(order_id LIKE '00%', 0, fee))::DECIMAL(30, 2) AS his_fee,
    sum(if(paid = '1', fee, 0))::DECIMAL(30, 2) AS paid_fee,
    sum(if(paid = '1' AND in_mart IS NOT TRUE, fee, 0))::DECIMAL(30, 2) AS unlisted_fee
FROM fees
GROUP BY ALL
