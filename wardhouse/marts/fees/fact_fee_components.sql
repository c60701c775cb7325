-- Known clinicians' fees on EHR orders, with the sum of the facility's components.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC),
list_prices AS (
    SELECT obj_id, p.payplan_id, p.tariff AS price FROM (SELECT obj_id, unnest(prices) AS p FROM catalog_objects)
),
facility AS (
    SELECT order_id, sum(a.amount)::DECIMAL(30, 2) AS facility_fee
    FROM (SELECT order_id, unnest(accounts) AS a FROM latest_orders)
    WHERE a.account_id ILIKE 'srn%'
    GROUP BY 1
)
SELECT
    order_id, r.role_no, s.employee_id,
    coalesce(s.employee_name, '-') AS doctor_name,
    year(ordered_at)::INT AS order_year,
    month(ordered_at)::INT AS order_month,
    CASE o.status WHEN 'new' THEN 'normal' WHEN 'cancelled' THEN 'nullified' ELSE o.status END AS status,
    if(payplan_id = 71, 'BPJS', 'Non BPJS') AS payer_class,
    coalesce(price, 0) AS list_tariff,
    coalesce(r.tariff - r.discount, 0)::DECIMAL(30, 2) AS clinician_fee,
    facility_fee
FROM (SELECT *, unnest(order_roles) AS r FROM latest_orders WHERE order_id LIKE '00%') o
JOIN staff s ON s.employee_id::VARCHAR = split(r.performer, '.')[2]
LEFT JOIN list_prices USING (obj_id, payplan_id)
LEFT JOIN facility USING (order_id)
