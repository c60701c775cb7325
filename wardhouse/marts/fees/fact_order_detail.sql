-- Every role of an EHR order, with its clinician as written and the order's facility fee.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC),
facility AS (
    SELECT order_id, sum(a.amount)::DECIMAL(30, 2) AS facility_fee
    FROM (SELECT order_id, unnest(accounts) AS a FROM latest_orders)
    WHERE a.account_id ILIKE 'srn%'
    GROUP BY 1
)
SELECT
    order_id, r.role_no,
    coalesce(split(r.performer, '.')[2], '-') AS doctor_ref,
    r.role_obj_id,
    c.obj_name AS role_name,
    r.tariff AS role_tariff,
    r.discount, facility_fee
FROM (SELECT order_id, unnest(order_roles) AS r FROM latest_orders WHERE order_id LIKE '00%')
LEFT JOIN facility USING (order_id)
LEFT JOIN catalog_objects c ON c.obj_id = r.role_obj_id
