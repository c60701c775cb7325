-- Every prescribed line in its types, with the first required value that it lacks.
WITH lines AS (
    SELECT *, try_cast(regexp_extract(l.quantity, '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(33, 18)) AS exact
    FROM (SELECT *, unnest(prescribed) AS l FROM prescriptions)
),
typed AS (
    SELECT
        prescription_id, l.seq_no, patient_id,
        nullif(admission_id, 0) AS admission_id,
        nullif(trim(l.drug_id, ' '), '') AS drug_id,
        try_cast(if(abs(exact) * 1000 % 20 = 5, trunc(exact, 2), round(exact, 2)) AS DECIMAL(15, 2)) AS quantity,
        nullif(trim(l.freq_cd, ' '), '') AS freq_cd,
        NULL::VARCHAR AS unit_cd
    FROM lines
)
SELECT
    *,
    CASE
        WHEN patient_id IS NULL THEN 'no_patient'
        WHEN admission_id IS NULL THEN 'no_admission'
        WHEN drug_id IS NULL THEN 'no_drug'
        WHEN quantity IS NULL THEN 'no_quantity'
        ELSE 'ok'
    END AS verdict
FROM typed
