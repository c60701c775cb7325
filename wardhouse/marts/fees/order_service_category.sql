-- Each order's category, from the names of its service and unit.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC)
SELECT
    order_id,
    CASE
        WHEN obj_name ILIKE '%konsul%' THEN 'jalan'
        WHEN obj_name ILIKE '%visit%' THEN 'visitasi'
        WHEN regexp_matches(lower(org_name), 'lab|radiologi')
            OR regexp_matches(
                lower(obj_name),
                'usg|sgpt|sgot|osmolaritas plasma|ferritin|ultrasound|ekg|eeg|tinja|trigli|puasa|gliko|hb|sputum'
            )
            OR regexp_matches(lower(obj_name), '^(ct|mri|anti) ')
            OR order_id NOT LIKE '00%' AND regexp_matches(lower(obj_name), 'transportasi|administrasi|^kain laken ')
            THEN 'penunjang'
        ELSE 'tindakan'
    END AS category
FROM latest_orders LEFT JOIN catalog_objects USING (obj_id) LEFT JOIN org_units USING (org_id)
