-- The lines of final prescriptions, once for each target.
SELECT
    unnest(['primary', 'secondary']) AS target_name,
    prescription_id, l.seq_no, patient_id, admission_id, l.drug_id, l.quantity, l.freq_cd, created_at
FROM (SELECT *, unnest(prescribed) AS l FROM prescriptions WHERE status = 'final')
