-- The chosen codes that their question does not offer.
WITH options AS (
    SELECT
        obj_id,
        regexp_extract_all(option_script, '\$VAL_OPTION\["(\d+)"\] = "(.*?)";', 1) AS codes,
        regexp_extract_all(option_script, '\$VAL_OPTION\["(\d+)"\] = "(.*?)";', 2) AS labels
    FROM catalog_objects
),
questions (obj_id, way) AS (
    SELECT unnest([
        '55600', '55607', '55608', '55609', '55610', '55613', '55614', '56308', '56309', '56310', '56349',
        '69766', '69767', '69773', '162830'
    ]), 'position'
    UNION ALL SELECT unnest(['69763', '69764', '53835', '163038', '163039', '163040']), 'list'
    UNION ALL SELECT '55606', 'counts'
),
answers AS (
    SELECT DISTINCT ON (order_ref, obj_id)
        order_ref, obj_id, way, is_long, if(is_long = '1', long_value, obs_value) AS value
    FROM observations JOIN questions USING (obj_id)
    WHERE feed = 'form' AND panel_id IN (905, 1653, 2172)
    ORDER BY obs_id DESC
),
chosen AS (
    SELECT order_ref, obj_id, way, unnest(CASE
        WHEN way = 'list' THEN split(split(value, '^')[1], '|')
        WHEN way = 'counts' THEN regexp_extract_all(value, '(\d+)\^\d+', 1)
        WHEN is_long IS DISTINCT FROM '1' THEN [coalesce(nullif(regexp_extract(value, '^\d+'), ''), '0')]
    END) AS option_code
    FROM answers
    WHERE value IS NOT NULL
)
SELECT obj_id, option_code, count(DISTINCT order_ref) AS forms
FROM chosen LEFT JOIN options USING (obj_id)
WHERE option_code <> ''
    AND if(way = 'position', try_cast(option_code AS INT) < len(labels), list_contains(codes, option_code)) IS NOT TRUE
GROUP BY ALL
