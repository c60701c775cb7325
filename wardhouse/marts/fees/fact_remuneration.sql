-- The verified incentive lines that stand, by pay month.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC),
list_prices AS (
    SELECT obj_id, p.payplan_id, p.tariff AS price FROM (SELECT obj_id, unnest(prices) AS p FROM catalog_objects)
),
lines AS (SELECT *, order_id LIKE '00%' AS is_ehr, unnest(mart_lines) AS m FROM latest_orders)
SELECT
    order_id, m.role_no,
    date_trunc('month', m.verified_at)::DATE AS pay_month,
    m.employee_id,
    s.employee_name AS doctor_name,
    if(is_ehr AND coalesce(price, 0) = 0, lines.tariff, price) AS tariff,
    m.fee, m.remuneration,
    if(m.scheme = 'f', 'FFS', 'FFP') AS pay_scheme,
    if(is_ehr, if(payplan_id = 71, 'JKN', 'Non JKN'), if(payplan_id = 8, 'Eksekutif', 'Eksekutif Jaminan'))
        AS payer_class
FROM lines LEFT JOIN list_prices USING (obj_id, payplan_id) LEFT JOIN staff s ON s.employee_id = m.employee_id
WHERE m.verified_at IS NOT NULL AND m.status <> 'nullified' AND (NOT is_ehr OR s.status = 'active')
