-- Every version of every bed, numbered by start, changed before new, system and bed.
WITH readings AS (
    SELECT * REPLACE (trim(bed_id, ' ') AS bed_id, trim(location_id, ' ') AS location_id)
    FROM (SELECT unnest(beds, recursive := true) FROM org_units)
),
versions AS (
    SELECT *, lag(polled_at) OVER timeline IS NULL AS is_new
    FROM (SELECT *, [bed_name, location_id, condition_cd, status] AS state FROM readings)
    WINDOW timeline AS (PARTITION BY bed_id ORDER BY polled_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER timeline
)
SELECT
    row_number() OVER (ORDER BY polled_at, is_new, source_system NULLS FIRST, bed_id) AS bed_sk,
    bed_id, source_system, bed_name, location_id, condition_cd, status,
    polled_at AS scd_start,
    lead(polled_at) OVER (PARTITION BY bed_id ORDER BY polled_at) AS scd_end,
    (scd_end IS NULL)::INT AS scd_active
FROM versions
