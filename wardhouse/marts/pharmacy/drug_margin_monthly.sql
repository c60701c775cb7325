-- Sales, cost and margin per drug and month, net of returns.
WITH lines AS (SELECT *, unnest(d.drug_lines) AS l FROM (SELECT *, unnest(dispenses) AS d FROM prescriptions)),
deliveries AS (SELECT obj_id, unnest(purchases, recursive := true) FROM catalog_objects),
costed AS (
    SELECT
        trim(l.drug_id, ' ') AS drug_id,
        date_trunc('month', d.dispensed_at)::DATE AS month_start,
        if(d.return_ind = '1', -l.total_price, l.total_price) AS sales,
        try_cast(regexp_extract(l.quantity, '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(22, 10))
            * if(d.return_ind = '1', -unit_cost, unit_cost) AS cost
    FROM lines LEFT JOIN deliveries ON obj_id = trim(l.drug_id, ' ') AND delivered_at <= d.dispensed_at
    WHERE status = 'final' AND d.status = 'normal' AND d.dispensed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prescription_id, d.order_id, l.seq_no ORDER BY delivered_at DESC, unit_cost DESC NULLS LAST
    ) = 1
)
SELECT
    drug_id, month_start,
    count(*) AS line_count,
    count(cost) FILTER (sales IS NOT NULL) AS costed_lines,
    coalesce(sum(sales), 0)::DECIMAL(38, 4) AS net_sales,
    round(coalesce(sum(cost) FILTER (sales IS NOT NULL), 0), 4)::DECIMAL(38, 4) AS net_cost,
    (coalesce(sum(sales) FILTER (cost IS NOT NULL), 0) - net_cost)::DECIMAL(38, 4) AS margin
FROM costed
WHERE drug_id IN (SELECT obj_id FROM catalog_objects)
GROUP BY 1, 2
