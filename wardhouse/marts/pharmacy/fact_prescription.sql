-- The lines prescribed to real patients during an encounter.
WITH patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC),
-- Dose frequency codes and how a label reads them.
frequencies (code, label) AS (
    VALUES
        ('1', '1 kali per hari'),
        ('2', '2 kali per hari'),
        ('3', '3 kali per hari'),
        ('4', '4 kali per hari'),
        ('5', 'tiap jam'),
        ('6', 'tiap 2 jam'),
        ('7', 'tiap 3 jam'),
        ('8', 'tiap 4 jam'),
        ('9', 'tiap 6 jam'),
        ('10', 'tiap 8 jam'),
        ('11', 'tiap 12 jam'),
        ('12', 'tiap 24 jam'),
        ('13', 'selang sehari'),
        ('14', '1 kali per minggu'),
        ('15', 'setiap 2 minggu'),
        ('16', 'setiap 28 hari'),
        ('17', 'setiap 30 hari'),
        ('18', 'bila perlu'),
        ('19', '1 kali'),
        ('20', '5 kali per hari'),
        ('21', '6 kali per hari'),
        ('23', 'tiap 72 jam')
),
lines AS (SELECT *, trim(l.freq_cd, ' ') AS code FROM (SELECT *, unnest(prescribed) AS l FROM prescriptions))
SELECT
    prescription_id, l.seq_no, patient_id, admission_id, doctor_id,
    trim(l.drug_id, ' ') AS drug_id,
    c.obj_name AS drug_name,
    trim(l.quantity, ' ') AS quantity,
    coalesce(label, code) AS frequency,
    (c.formulary_name IS NOT NULL)::INT AS is_formulary,
    lines.created_at, lines.status
FROM lines
LEFT JOIN frequencies USING (code)
LEFT JOIN patients p USING (patient_id)
LEFT JOIN catalog_objects c ON c.obj_id = trim(l.drug_id, ' ')
WHERE admission_id <> 0 AND p.is_test IS NOT TRUE
