-- uses: integrated_reports categories
SELECT row_number() OVER (ORDER BY arrival_no) AS complaint_key, complaint_id, event_id,
    dense_rank() OVER (ORDER BY r.student_key) AS student_key,
    dense_rank() OVER (ORDER BY campus, zone, facility, floor, room) AS location_key,
    dense_rank() OVER (ORDER BY full_date) AS date_key,
    dense_rank() OVER (ORDER BY hour) AS time_key,
    category_key,
    list_position(['Low', 'Medium', 'High', 'Critical'], severity)::bigint AS severity_key,
    dense_rank() OVER (ORDER BY source_system) AS source_key,
    complaint_clean, impact_rating, occupancy_pct, humidity_pct, recurring, status, resolution_hours, has_image,
    service_sessions, is_known_anomaly, observed_at
FROM integrated_reports r JOIN categories USING (category)
