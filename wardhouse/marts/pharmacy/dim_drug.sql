-- The distinct mappings of local drugs to the national catalogue.
SELECT DISTINCT *
FROM (SELECT obj_id, unnest(national_codes, recursive := true) FROM catalog_objects)
WHERE national_code IS NOT NULL AND status <> 'duplicate'
