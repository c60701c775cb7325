-- Prescribed, dispensed and returned quantities per final prescription and drug.
WITH signed AS (FROM prescriptions WHERE status = 'final'),
typed AS (
    SELECT prescription_id, 'prescribed' AS kind, l.drug_id, l.quantity
    FROM (SELECT prescription_id, unnest(prescribed) AS l FROM signed) WHERE l.status = 'normal'
    UNION ALL
    SELECT prescription_id, if(d.return_ind = '1', 'returned', 'dispensed'), l.drug_id, l.quantity
    FROM (SELECT *, unnest(d.drug_lines) AS l FROM (SELECT prescription_id, unnest(dispenses) AS d FROM signed))
    WHERE d.status = 'normal'
),
lines AS (
    SELECT prescription_id, kind, trim(drug_id, ' ') AS drug_id,
        try_cast(regexp_extract(quantity, '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(20, 4)) AS amount
    FROM typed
)
SELECT
    prescription_id, drug_id,
    coalesce(sum(amount) FILTER (kind = 'prescribed'), 0)::DECIMAL(30, 4) AS prescribed_qty,
    coalesce(sum(amount) FILTER (kind = 'dispensed'), 0)::DECIMAL(30, 4) AS dispensed_qty,
    coalesce(sum(amount) FILTER (kind = 'returned'), 0)::DECIMAL(30, 4) AS returned_qty,
    CASE
        WHEN bool_and(kind <> 'prescribed') THEN 'not_prescribed'
        WHEN bool_and(kind <> 'dispensed') THEN 'not_dispensed'
        WHEN count(amount) < count(*) THEN 'unreadable'
        ELSE ['short', 'filled', 'over'][2 + sign(dispensed_qty - returned_qty - prescribed_qty)]
    END AS finding
FROM lines
WHERE drug_id <> ''
GROUP BY prescription_id, drug_id
