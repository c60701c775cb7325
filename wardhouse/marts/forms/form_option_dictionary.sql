-- Every question's codes, each with the label and position of its last entry.
WITH options AS (
    SELECT
        obj_id,
        regexp_extract_all(option_script, '\$VAL_OPTION\["(\d+)"\] = "(.*?)";', 1) AS codes,
        regexp_extract_all(option_script, '\$VAL_OPTION\["(\d+)"\] = "(.*?)";', 2) AS labels
    FROM catalog_objects
)
SELECT obj_id, code AS option_code, label AS option_label, place::INT AS option_no
FROM (
    SELECT obj_id, unnest(codes) AS code, unnest(labels) AS label, generate_subscripts(codes, 1) AS place FROM options
)
QUALIFY place = max(place) OVER (PARTITION BY obj_id, code)
