-- Whole-number tariffs as first handed over, before or after 1 March, and whether they still hold.
WITH list_prices AS (
    SELECT obj_id, p.payplan_id, p.tariff AS price FROM (SELECT obj_id, unnest(prices) AS p FROM catalog_objects)
),
extracted_orders AS (
    SELECT *
    FROM (
        SELECT 1 AS load_no, * FROM service_orders WHERE polled_at < '2024-03-01'
        UNION ALL
        SELECT 2, * FROM service_orders
    )
    QUALIFY row_number() OVER (PARTITION BY load_no, order_id ORDER BY polled_at DESC) = 1
),
verified AS (
    SELECT DISTINCT
        load_no, order_id, o.obj_id, r.role_obj_id, if(order_id LIKE '00%' AND o.tariff = 0, price, o.tariff) AS amount
    FROM (SELECT *, unnest(order_roles) AS r FROM (SELECT *, unnest(mart_lines) AS m FROM extracted_orders)) o
    LEFT JOIN list_prices p ON p.obj_id = o.obj_id AND p.payplan_id = 71
    WHERE m.role_no = r.role_no AND m.verified_at IS NOT NULL AND (order_id NOT LIKE '00%' OR p.obj_id IS NOT NULL)
),
tariffs AS (
    SELECT *, if(abs(amount) % 2 = 0.5, trunc(amount), round(amount))::BIGINT AS whole
    FROM verified
    WHERE amount IS NOT NULL
)
SELECT
    order_id, obj_id, role_obj_id,
    arg_min(whole, load_no) AS proc_tariff,
    min(load_no) AS load_no,
    min(whole) <> max(whole) AS is_stale
FROM tariffs
GROUP BY 1, 2, 3
