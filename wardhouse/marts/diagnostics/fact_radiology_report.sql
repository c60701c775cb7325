-- Distinct radiology reports, each under the id of its last copy.
WITH reports AS (
    SELECT
        max(obs_id) AS report_id,
        coalesce(report.mrn[1:3] || '-' || report.mrn[4:5] || '-' || report.mrn[6:7], '') AS medical_no,
        nullif(regexp_extract(order_ref, '[A-Z]+'), '') AS modality,
        nullif(regexp_extract(order_ref, '[0-9]+'), '') AS order_id,
        obj_id,
        CASE WHEN regexp_full_match(report.ordered_text, '\d{14}|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(report.ordered_text, ['%Y%m%d%H%M%S', '%Y-%m-%d %H:%M:%S'])
        END AS ordered_at,
        CASE WHEN regexp_full_match(report.observed_text, '\d{14}|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(report.observed_text, ['%Y%m%d%H%M%S', '%Y-%m-%d %H:%M:%S'])
        END AS reported_at,
        coalesce(report.report_text, report.addendum) AS report_text,
        report.observer_id AS author,
        report.addendum_observer_id AS amender
    FROM observations
    WHERE feed = 'radiology'
    GROUP BY ALL
)
SELECT
    * EXCLUDE (author, amender),
    coalesce(author, amender) AS observer_id,
    if(amender IS NULL, 'n', 'y') AS is_addendum
FROM reports
