WITH due AS (
    FROM live_complaints
    WHERE id IN (SELECT complaint_id FROM refresh_queue WHERE processed_at IS NULL)
      AND id NOT IN (SELECT complaint_id FROM live_facts)
), locations AS (
    FROM live_locations
    UNION ALL
    SELECT (SELECT coalesce(max(location_key), 0) FROM live_locations)
        + row_number() OVER (ORDER BY zone, facility, floor_name, room_name), *
    FROM (SELECT zone, facility, floor_name, room_name FROM due
          EXCEPT SELECT zone, facility, floor_name, room_name FROM live_locations)
), facts AS (
    FROM live_facts
    UNION ALL
    SELECT id, location_key, category, impact_rating, predicted_risk, observed_at, timestamptz '2026-04-01 00:00:00+00'
    FROM due JOIN locations USING (zone, facility, floor_name, room_name)
)
SELECT complaint_id, location_key, zone, facility, floor_name, room_name,
    category, impact_rating, predicted_risk, observed_at, loaded_at
FROM facts LEFT JOIN locations USING (location_key)
