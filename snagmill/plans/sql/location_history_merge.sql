WITH latest AS (
    FROM location_history
    QUALIFY row_number() OVER (PARTITION BY campus, zone, facility, floor, room ORDER BY version_number DESC) = 1
), changed AS (
    SELECT DISTINCT m.*, coalesce(version_number, 0) + 1 AS version_number
    FROM facility_master m LEFT JOIN latest h USING (campus, zone, facility, floor, room)
    WHERE (is_current = 1 AND h.facility_type = m.facility_type
           AND h.latitude = m.latitude AND h.longitude = m.longitude) IS NOT TRUE
), closed AS (
    FROM location_history SEMI JOIN changed USING (campus, zone, facility, floor, room) WHERE is_current = 1
)
FROM location_history ANTI JOIN closed USING (location_key)
UNION ALL BY NAME
SELECT * REPLACE (timestamptz '2026-03-31 23:59:59+00' AS valid_to, 0 AS is_current) FROM closed
UNION ALL BY NAME
SELECT *, timestamptz '2026-04-01 00:00:00+00' AS valid_from, 1 AS is_current,
    (SELECT coalesce(max(location_key), 0) FROM location_history)
        + row_number() OVER (ORDER BY campus, zone, facility, floor, room) AS location_key
FROM changed
