-- Real patients' urology answers as text, split per choice where wanted, with terminology codes.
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
    WHERE feed = 'form' AND panel_id = 1653
    ORDER BY obs_id DESC
),
decoded AS (
    SELECT
        order_ref, obj_id,
        CASE
            WHEN is_short AND obj_id = '162830' THEN labels[try_cast('0' || regexp_extract(value, '^\d+') AS INT) + 1]
            WHEN obj_id IN ('53835', '163039', '163040') THEN array_to_string(
                [coalesce(labels[-list_position(list_reverse(codes), code)], code) FOR code IN split(value, '|')], ', '
            )
            WHEN obj_id = '163038' THEN array_to_string(
                [
                    coalesce(labels[-list_position(list_reverse(codes), code)], 'Unknown(' || code || ')')
                    FOR code IN split(split(value, '^')[1], '|')
                ],
                ', '
            ) || coalesce(' : ' || nullif(regexp_extract(value, '(?s)\^(.*)', 1), ''), '')
            ELSE value
        END AS words,
        if(obj_id IN ('53835', '163040') AND words IS NOT NULL, split(words, ', '), [words]) AS parts
    FROM answers ANTI JOIN (FROM patients WHERE is_test) USING (patient_id) LEFT JOIN options USING (obj_id)
),
choices AS (
    SELECT order_ref, obj_id, generate_subscripts(parts, 1)::INT AS seq_no, unnest(parts) AS answer FROM decoded
),
terms AS (SELECT obj_id, unnest(concepts, recursive := true) FROM catalog_objects)
SELECT choices.*, coalesce(concept_code, '-') AS concept_code
FROM choices LEFT JOIN terms ON terms.obj_id = choices.obj_id AND option_label = answer
