-- The distinct verified lines of services that have a ministry category.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC),
list_prices AS (
    SELECT obj_id, p.payplan_id, p.tariff AS price FROM (SELECT obj_id, unnest(prices) AS p FROM catalog_objects)
)
SELECT DISTINCT
    order_id, obj_id, c.obj_name, c.ministry_category, m.employee_id, s.employee_name, u.org_name, m.fee,
    price AS list_tariff,
    if(payplan_id = 71, 'BPJS', 'Non BPJS') AS payer_class,
    m.verified_at
FROM (SELECT order_id, obj_id, payplan_id, unnest(mart_lines) AS m FROM latest_orders)
JOIN catalog_objects c USING (obj_id)
LEFT JOIN list_prices USING (obj_id, payplan_id)
LEFT JOIN staff s ON s.employee_id = m.employee_id
LEFT JOIN org_units u ON u.org_id = s.org_id
WHERE c.ministry_category IS NOT NULL AND m.verified_at IS NOT NULL
