SELECT id, row_number() OVER (ORDER BY observed_at DESC, id) AS position, title, complaint_text, category,
    predicted_category, confidence, zone, facility, floor_name, room_name, location_label, impact_rating,
    true AS anonymous, duplicate_count, incident_id, predicted_risk, resolution_hours,
    coalesce(image_sha256, '') != '' AS has_image, status, observed_at, count(*) OVER () >= 50 AS has_more
FROM live_complaints WHERE expires_at > timestamptz '2026-04-01 00:00:00+00'
ORDER BY 2 LIMIT 50
