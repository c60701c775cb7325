-- The roles of verified orders against their incentive lines, with the tariff that payroll gets.
WITH latest AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC),
lines AS (
    FROM (SELECT order_id, true AS has_line, unnest(mart_lines, recursive := true) FROM latest)
    WHERE verified_at IS NOT NULL
),
roles AS (SELECT order_id, true AS has_role, unnest(order_roles, recursive := true) FROM latest),
months AS (SELECT order_id, date_trunc('month', min(verified_at))::DATE AS pay_month FROM lines GROUP BY ALL),
prices AS (FROM (SELECT obj_id, unnest(prices, recursive := true) FROM catalog_objects) WHERE payplan_id = 71),
tariffs AS (
    SELECT order_id, CASE
        WHEN order_id NOT LIKE '00%' THEN o.tariff
        WHEN p.payplan_id IS NOT NULL THEN if(o.tariff = 0, p.tariff, o.tariff)
    END AS amount
    FROM latest o LEFT JOIN prices p USING (obj_id)
)
SELECT
    order_id, role_no, pay_month, role_obj_id,
    if(has_role, coalesce(tariff - discount, 0), NULL)::DECIMAL(30, 2) AS role_fee,
    fee AS mart_fee,
    CASE
        WHEN has_role IS NULL THEN 'no_role' WHEN has_line IS NULL THEN 'no_line'
        WHEN role_fee = fee THEN 'agreed' ELSE 'differs'
    END AS finding,
    if(
        has_role AND (has_line OR order_id NOT LIKE '00%'),
        if(abs(amount) % 2 = 0.5, trunc(amount), round(amount)),
        NULL
    )::BIGINT AS proc_tariff
FROM roles FULL JOIN lines USING (order_id, role_no) JOIN months USING (order_id) JOIN tariffs USING (order_id)
