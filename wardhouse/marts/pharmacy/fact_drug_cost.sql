-- Billed drug lines with the purchases that were the latest when they were dispensed.
WITH lines AS (SELECT *, unnest(d.drug_lines) AS l FROM (SELECT *, unnest(dispenses) AS d FROM prescriptions)),
deliveries AS (SELECT DISTINCT * FROM (SELECT obj_id, unnest(purchases, recursive := true) FROM catalog_objects)),
billed AS (
    SELECT
        prescription_id, d.order_id, l.seq_no, d.billing_id, trim(l.drug_id, ' ') AS drug_id, d.dispensed_at,
        l.unit_price, l.total_price
    FROM lines
    SEMI JOIN billing_transactions t
        ON t.billing_id = d.billing_id AND t.patient_id = lines.patient_id AND t.admission_id = lines.admission_id
    WHERE status = 'final' AND trim(l.drug_id, ' ') IN (SELECT obj_id FROM catalog_objects)
)
SELECT billed.*, purchase_id, delivered_at, unit_cost
FROM billed LEFT JOIN deliveries ON obj_id = drug_id AND delivered_at <= dispensed_at
QUALIFY rank() OVER (PARTITION BY prescription_id, order_id, seq_no ORDER BY delivered_at DESC) = 1
