-- The unit versions, found by looking at every unit and its parent at every poll time.
WITH states AS (
    SELECT moment, org_id, org_name, kind, parent_id, status IS DISTINCT FROM 'deleted' AS is_live
    FROM (SELECT DISTINCT polled_at AS moment FROM unit_records) JOIN unit_records ON polled_at <= moment
    QUALIFY row_number() OVER (PARTITION BY moment, org_id ORDER BY polled_at DESC) = 1
),
described AS (
    SELECT u.moment, u.org_id, if(u.is_live, {
        'org_name': u.org_name, 'kind': u.kind, 'parent_id': u.parent_id, 'parent_name': p.org_name,
        'source_system': if(u.org_id IN (687, 1872, 2418) OR u.parent_id IN (687, 1872, 2418), 2, 1)
    }, NULL) AS unit
    FROM states u LEFT JOIN states p ON p.moment = u.moment AND p.org_id = u.parent_id AND p.is_live
),
changes AS (
    SELECT *, row_number() OVER history = 1 AS is_first FROM described
    WINDOW history AS (PARTITION BY org_id ORDER BY moment)
    QUALIFY is_first OR unit IS DISTINCT FROM lag(unit) OVER history
)
SELECT
    org_id, moment AS scd_start, row_number() OVER (ORDER BY moment, is_first, org_id) AS unit_sk, unit.*,
    lead(moment) OVER (PARTITION BY org_id ORDER BY moment) AS scd_end, (scd_end IS NULL)::INT AS scd_active
FROM changes
QUALIFY unit IS NOT NULL
