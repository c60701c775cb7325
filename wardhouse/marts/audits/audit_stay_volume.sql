-- Real patients' located placements per start day, system and census flag.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC),
units AS (
    SELECT org_id, poli_code, if(list_has_any([org_id, parent_id], [687, 1872, 2418]), 2, 1) AS source_system
    FROM org_units
),
places AS (SELECT org_id, unnest(locations, recursive := true) FROM org_units),
placements AS (
    SELECT unnest(stays, recursive := true) FROM encounters ANTI JOIN (FROM patients WHERE is_test) USING (patient_id)
)
SELECT start_at::DATE AS start_date, source_system, coalesce(census, 'null') AS census, count(*) AS row_total
FROM placements JOIN units USING (org_id) LEFT JOIN places USING (org_id, location_id)
WHERE location_id <> '0'
GROUP BY ALL
