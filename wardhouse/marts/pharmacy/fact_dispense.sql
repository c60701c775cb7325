-- The catalog drugs dispensed to real patients on final prescriptions.
WITH patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC),
lines AS (SELECT *, unnest(d.drug_lines) AS l FROM (SELECT *, unnest(dispenses) AS d FROM prescriptions))
SELECT
    prescription_id, d.order_id, l.seq_no, patient_id, admission_id, p.medical_no,
    c.obj_id AS drug_id,
    c.obj_name AS drug_name,
    trim(l.quantity, ' ') AS quantity,
    l.unit_price, l.total_price,
    if(d.status = 'normal', 'final', 'cancel') AS dispense_status,
    (c.formulary_name IS NOT NULL)::INT AS is_formulary,
    d.dispensed_at
FROM lines
JOIN patients p USING (patient_id)
JOIN catalog_objects c ON c.obj_id = trim(l.drug_id, ' ')
WHERE lines.status = 'final' AND admission_id <> 0 AND p.is_test IS NOT TRUE
