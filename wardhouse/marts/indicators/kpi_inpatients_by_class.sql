-- Distinct inpatients per ward class on each day of the first quarter of 2024.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
census_locations AS (FROM (SELECT org_id, unnest(locations, recursive := true) FROM org_units) WHERE census = '1'),
days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS day),
placements AS (
    SELECT patient_id, unnest(stays) AS s
    FROM encounters
    WHERE admission_type = 'inpatient' AND status NOT IN ('cancelled', 'nullified')
)
SELECT day AS txn_date, coalesce(c.ward_class, '-') AS ward_class, count(DISTINCT patient_id) AS total, 0 AS is_sent
FROM placements
JOIN census_locations c ON c.org_id = s.org_id AND c.location_id = s.location_id
JOIN days ON s.start_at::DATE <= day AND (s.stop_at IS NULL OR day <= s.stop_at::DATE)
WHERE s.status NOT IN ('nullified', 'reserved')
GROUP BY ALL
