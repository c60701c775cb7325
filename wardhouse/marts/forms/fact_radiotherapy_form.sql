-- Real patients' radiotherapy answers as text, with one row per line of the check-up grid.
WITH patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC),
options AS (
    SELECT
        obj_id,
        regexp_extract_all(option_script, '\$VAL_OPTION\["(\d+)"\] = "(.*?)";', 1) AS codes,
        regexp_extract_all(option_script, '\$VAL_OPTION\["(\d+)"\] = "(.*?)";', 2) AS labels
    FROM catalog_objects
),
answers AS (
    SELECT DISTINCT ON (order_ref, obj_id)
        order_ref, obj_id, patient_id, admission_id,
        is_long IS DISTINCT FROM '1' AS is_short,
        if(is_long = '1', long_value, obs_value) AS value
    FROM observations
    WHERE feed = 'form' AND panel_id = 2172
    ORDER BY obs_id DESC
),
real_answers AS (FROM answers ANTI JOIN (FROM patients WHERE is_test) USING (patient_id)),
grids AS (
    SELECT order_ref, obj_id, json_extract(try_cast(value AS JSON), '$.body[*]') AS body
    FROM real_answers
    WHERE obj_id = '54774'
),
decoded AS (
    SELECT
        order_ref, obj_id, seq_no::INT AS seq_no,
        cells ->> 0 AS checkup, trim(cells ->> 1, ' ') AS checkup_date, cells ->> 2 AS answer, 0::BIGINT AS max_code
    FROM (SELECT order_ref, obj_id, generate_subscripts(body, 1) AS seq_no, unnest(body) AS cells FROM grids)
    UNION ALL
    SELECT
        order_ref, obj_id, 1, '-', '-',
        CASE
            WHEN is_short AND obj_id IN ('69766', '69767', '69773')
                THEN labels[try_cast('0' || regexp_extract(value, '^\d+') AS INT) + 1]
            WHEN obj_id IN ('69763', '69764') THEN array_to_string(
                [coalesce(labels[-list_position(list_reverse(codes), code)], code) FOR code IN split(value, '|')], ', '
            )
            ELSE value
        END,
        coalesce(
            list_max([
                nullif(try_cast(code AS BIGINT), if(obj_id = '69763', 9, -1))
                FOR code IN split(value, '|')
                IF obj_id IN ('69763', '69764') AND regexp_full_match(code, '\d+')
            ]),
            0
        )
    FROM real_answers LEFT JOIN options USING (obj_id)
    WHERE obj_id <> '54774'
)
SELECT * REPLACE (replace(replace(answer, chr(9), ' '), '\n', chr(10)) AS answer) FROM decoded
