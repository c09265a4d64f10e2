-- uses: clean_reports
SELECT complaint_id AS id, place // 200 + 1 AS page, (place % 200 + 1)::int AS position, category,
    facility || ' · ' || room AS location, zone, facility, floor, room, time_band, hour, day_name, observed_at,
    impact_rating AS rating, complaint_clean AS text, status, occupancy_pct, humidity_pct, resolution_hours,
    true AS anonymous
FROM (SELECT *, row_number() OVER (ORDER BY observed_at DESC, complaint_id) - 1 AS place FROM clean_reports)
