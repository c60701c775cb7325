-- The findings on real patients' pathology forms, as text.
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
    WHERE feed = 'form' AND panel_id = 905
    ORDER BY obs_id DESC
),
decoded AS (
    SELECT
        *,
        labels[try_cast('0' || regexp_extract(value, '^\d+') AS INT) + 1] AS choice,
        CASE
            WHEN is_short AND obj_id IN (
                '55600', '55607', '55608', '55609', '55610', '55613', '56308', '56309', '56310', '56349'
            ) THEN choice
            WHEN is_short AND obj_id = '55614' THEN choice || ': ' || split(value, '^')[-1]
            WHEN obj_id = '55606' THEN array_to_string(
                [
                    coalesce(labels[-list_position(list_reverse(codes), split(pair, '^')[1])], split(pair, '^')[1])
                        || ' = ' || split(pair, '^')[2]
                    FOR pair IN regexp_extract_all(value, '\d+\^\d+')
                ],
                ', '
            )
            ELSE value
        END AS words
    FROM answers LEFT JOIN options USING (obj_id)
)
SELECT order_ref, obj_id, patient_id, admission_id, replace(replace(words, chr(9), ' '), '\n', chr(10)) AS answer
FROM decoded LEFT JOIN patients p USING (patient_id)
WHERE obj_id NOT IN ('68724', '68725') AND p.is_test IS NOT TRUE
