-- Per ward and day: the distinct encounters present between every two moments at which anything happens.
WITH days AS (SELECT DATE '2024-01-01' + offset_days::INT AS report_date FROM range(91) AS offsets(offset_days)),
places AS (FROM (SELECT org_id, unnest(locations, recursive := true) FROM org_units) WHERE census = '1'),
encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
placements AS (
    SELECT org_id, (patient_id, admission_id) AS encounter, date_trunc('second', start_at) AS starts,
        coalesce(date_trunc('second', stop_at), TIMESTAMP '9999-01-01') AS stops
    FROM (
        SELECT patient_id, admission_id, unnest(stays, recursive := true)
        FROM encounters WHERE status NOT IN ('cancelled', 'nullified')
    )
    JOIN places USING (org_id, location_id)
    WHERE status NOT IN ('nullified', 'reserved')
),
moments AS (
    SELECT org_id, moment,
        lead(moment, 1, TIMESTAMP '2024-04-01') OVER (PARTITION BY org_id ORDER BY moment) AS next_moment
    FROM (
        SELECT org_id, unnest([starts, stops]) AS moment FROM placements
        UNION SELECT org_id, report_date FROM places, days
    )
    WHERE moment >= TIMESTAMP '2024-01-01' AND moment < TIMESTAMP '2024-04-01'
),
loads AS (
    SELECT org_id, moment::DATE AS report_date, max(present) AS peak_encounters,
        sum(present * date_diff('second', moment, next_moment))::BIGINT AS occupied_seconds
    FROM (
        SELECT m.*, count(DISTINCT encounter) AS present
        FROM moments m LEFT JOIN placements p ON p.org_id = m.org_id AND starts <= moment AND moment < stops
        GROUP BY ALL
    )
    GROUP BY ALL
),
readings AS (
    SELECT DISTINCT ON (report_date, org_id, trim(bed_id, ' '))
        report_date, org_id, condition_cd, trim(location_id, ' ') AS location_id
    FROM days JOIN (SELECT org_id, unnest(beds, recursive := true) FROM org_units) ON polled_at::DATE <= report_date
    ORDER BY polled_at DESC
),
usable AS (
    SELECT org_id, report_date, count(*) AS beds
    FROM readings JOIN places USING (org_id, location_id) WHERE condition_cd = 'good' GROUP BY ALL
)
SELECT
    org_id, report_date, occupied_seconds, peak_encounters, coalesce(beds, 0) AS bed_count,
    occupied_seconds / (86400 * beds) AS occupancy_rate
FROM loads LEFT JOIN usable USING (org_id, report_date)
