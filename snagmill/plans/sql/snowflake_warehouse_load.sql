-- uses: clean_reports star_warehouse_load
WITH campuses AS (SELECT *, dense_rank() OVER (ORDER BY campus) AS campus_key FROM clean_reports),
    zones AS (SELECT *, dense_rank() OVER (ORDER BY campus_key, zone) AS zone_key FROM campuses),
    facilities AS (SELECT *, dense_rank() OVER (ORDER BY zone_key, facility) AS facility_key FROM zones),
    floors AS (SELECT *, dense_rank() OVER (ORDER BY facility_key, floor) AS floor_key FROM facilities),
    rooms AS (SELECT *, dense_rank() OVER (ORDER BY floor_key, room) AS room_key FROM floors)
SELECT complaint_key, campus_key, zone_key, facility_key, floor_key, room_key,
    date_key, time_key, category_key, severity_key, rooms.impact_rating, rooms.resolution_hours
FROM rooms JOIN star_warehouse_load USING (complaint_id)
