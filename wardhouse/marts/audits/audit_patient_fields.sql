-- Per hand-typed patient field: the values that are missing, junk, respelled by cleansing, or fine.
WITH patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC),
junk_patterns (field, pattern) AS (
    SELECT 'birthplace', '\d|tdk'
    UNION ALL SELECT 'nationality', '\d|tdk|tidak|^[^a-z]*$'
    UNION ALL SELECT unnest(['father_name', 'mother_name', 'spouse_name']), '\d|tdk|^[^a-z]*$'
    UNION ALL SELECT unnest(['national_id', 'phone', 'passport_no']), '^$|[a-z]'
    UNION ALL SELECT 'postcode', '^ *-? *$|[a-z]'
    UNION ALL SELECT 'email', '^[^@]*$|tdk|tidak'
),
judged AS (
    SELECT
        field,
        CASE
            WHEN coalesce(trim(typed, ' '), '') = '' THEN 'missing'
            WHEN typed = '-' OR regexp_matches(typed, pattern, 'i') THEN 'junk'
            WHEN field = 'postcode' AND typed <> trim(typed, ' ')
                OR field = 'nationality' AND regexp_matches(typed, '(?i)wni|indo|esia') AND typed <> 'INDONESIA'
                OR (field LIKE '%name' OR field IN ('birthplace', 'nationality')) AND typed <> upper(typed)
                THEN 'respelled'
            ELSE 'fine'
        END AS verdict
    FROM (
        FROM patients UNPIVOT INCLUDE NULLS (
            typed FOR field IN (
                birthplace, nationality, national_id, phone, email, postcode, passport_no,
                father_name, mother_name, spouse_name
            )
        )
    )
    JOIN junk_patterns USING (field)
)
SELECT
    field,
    count(*) FILTER (verdict = 'missing') AS missing,
    count(*) FILTER (verdict = 'junk') AS junk,
    count(*) FILTER (verdict = 'respelled') AS respelled,
    count(*) FILTER (verdict = 'fine') AS fine
FROM judged
GROUP BY field
