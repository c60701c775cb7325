-- Clinicians' fees on uninsured HIS orders, with what they leave of the list price for the facility.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC),
list_prices AS (
    SELECT obj_id, p.payplan_id, p.tariff AS price FROM (SELECT obj_id, unnest(prices) AS p FROM catalog_objects)
),
fees AS (
    SELECT
        order_id, r.role_no, r.employee_id,
        coalesce(s.employee_name, '-') AS doctor_name,
        coalesce(u.org_name, '-') AS staff_group,
        obj_id, o.status,
        if(payplan_id = 8, 'Eksekutif', 'Eksekutif Jaminan') AS payer_class,
        coalesce(price, 0) AS list_tariff,
        coalesce(r.tariff - r.discount, 0)::DECIMAL(30, 2) AS clinician_fee
    FROM (SELECT *, unnest(order_roles) AS r FROM latest_orders) o
    LEFT JOIN list_prices USING (obj_id, payplan_id)
    LEFT JOIN staff s ON s.employee_id = r.employee_id
    LEFT JOIN org_units u ON u.org_id = s.org_id
    WHERE order_id NOT LIKE '00%' AND payplan_id <> 71 AND obj_id NOT IN ('', '0', '40904', '36171')
        AND r.employee_id <> 0 AND r.role_obj_id <> '42386'
)
SELECT
    *,
    if(list_tariff = 0, 0, list_tariff - sum(clinician_fee) OVER (PARTITION BY order_id))::DECIMAL(30, 2)
        AS facility_fee
FROM fees
