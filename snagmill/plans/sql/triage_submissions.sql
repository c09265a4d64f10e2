-- uses: judged_posts
SELECT request_id, category, coalesce(post ->> 'zone', 'Unspecified') AS zone, facility,
    coalesce(post ->> 'floor', 'Unspecified') AS floor_name, coalesce(post ->> 'room', 'Unspecified') AS room_name,
    coalesce(post ->> 'location', facility) AS location_label, rating::int AS impact_rating,
    trunc(least(99, greatest(0, coalesce(try_cast(post ->> 'duplicateCount' AS double), 0))))::int AS duplicate_count,
    CASE WHEN duplicate_count >= 4 OR rating = 1 THEN 'CRITICAL' WHEN duplicate_count >= 2 OR rating = 2 THEN 'HIGH'
         WHEN rating = 3 THEN 'MEDIUM' ELSE 'LOW' END AS predicted_risk,
    round(greatest(0.4, 1 + 0.72 * (6 - impact_rating) + 0.35 * least(duplicate_count, 5)
        + 0.018 * coalesce(try_cast(post ->> 'occupancy' AS decimal(24, 9)), 55)), 1)::double AS resolution_hours
FROM judged_posts WHERE verdict = 'accepted'
