-- EHR stay flags after merging a window from 1 March, with suspicious downgrades judged again.
WITH units AS (
    SELECT org_id, poli_code, if(list_has_any([org_id, parent_id], [687, 1872, 2418]), 2, 1) AS source_system
    FROM org_units
),
census_locations AS (FROM (SELECT org_id, unnest(locations, recursive := true) FROM org_units) WHERE census = '1'),
polls AS (
    SELECT a.*, polled_at >= '2024-03-01' AS in_batch
    FROM admissions a JOIN units USING (org_id)
    WHERE source_system = 1
    QUALIFY row_number() OVER (PARTITION BY patient_id, admission_id, in_batch ORDER BY polled_at DESC) = 1
),
ward_stays AS (
    SELECT patient_id, admission_id, in_batch, true AS ever, bool_or(s.start_at >= '2024-03-01') AS lately
    FROM (SELECT patient_id, admission_id, in_batch, unnest(stays) AS s FROM polls)
    JOIN census_locations c ON c.org_id = s.org_id AND c.location_id = s.location_id
    WHERE s.org_id <> 104 AND s.status NOT IN ('nullified', 'reserved')
    GROUP BY ALL
),
flagged AS (
    SELECT
        patient_id, admission_id, in_batch, medical_no, admitted_at,
        ever IS TRUE AS ever, lately IS TRUE AS lately
    FROM polls LEFT JOIN ward_stays USING (patient_id, admission_id, in_batch)
),
paired AS (
    SELECT
        patient_id, admission_id,
        t.ever AS was_stay,
        b.in_batch,
        if(b.in_batch, b.medical_no, t.medical_no) AS medical_no,
        if(b.in_batch, b.admitted_at, t.admitted_at) AS admitted_at,
        b.medical_no IS NOT DISTINCT FROM t.medical_no AND b.admitted_at IS NOT DISTINCT FROM t.admitted_at AS same,
        (NOT b.lately AND t.ever AND same) IS TRUE AS rechecked,
        CASE WHEN rechecked THEN b.ever WHEN b.in_batch THEN b.lately ELSE t.ever END AS is_stay
    FROM (FROM flagged WHERE NOT in_batch) t FULL JOIN (FROM flagged WHERE in_batch) b USING (patient_id, admission_id)
)
SELECT
    patient_id, admission_id, medical_no, admitted_at,
    if(is_stay, 'y', 'n') AS stay_ind,
    rechecked,
    CASE
        WHEN was_stay IS NULL THEN 'inserted'
        WHEN in_batch AND (NOT same OR is_stay <> was_stay) THEN 'modified'
        ELSE 'unchanged'
    END AS change_type
FROM paired
