-- Known patients' dispensed lines, with returns at negative prices.
WITH lines AS (SELECT *, unnest(d.drug_lines) AS l FROM (SELECT *, unnest(dispenses) AS d FROM prescriptions))
SELECT
    prescription_id, d.order_id, l.seq_no,
    trim(l.drug_id, ' ') AS drug_id,
    trim(l.quantity, ' ') AS quantity,
    if(d.return_ind = '1', -l.unit_price, l.unit_price) AS unit_price,
    if(d.return_ind = '1', -l.total_price, l.total_price) AS total_price,
    if(d.return_ind = '1', 0, doctor_id) AS doctor_id,
    if(d.return_ind = '1', 'retur', dispense_method) AS dispense_method,
    if(d.status = 'normal', 'final', 'cancel') AS dispense_status
FROM lines
WHERE (d.return_ind = '1' OR status = 'final' AND admission_id <> 0)
    AND trim(l.drug_id, ' ') IN (SELECT obj_id FROM catalog_objects)
    AND patient_id IN (SELECT patient_id FROM patient_records)
