SELECT 'total' AS section, 'ALL' AS name, count(*) AS reports,
    (20 * sum(100 - 6 * (6 - impact_rating) - if(predicted_risk IN ('CRITICAL', 'HIGH'), 8, 0)) + count(*))
        // (2 * count(*)) / 10 AS value,
    max(loaded_at) AS refreshed_at
FROM live_facts
UNION ALL SELECT 'category', category, count(*), NULL, max(loaded_at) FROM live_facts GROUP BY category
UNION ALL (
    SELECT 'hotspot', facility, count(*), (200 * sum(impact_rating) + count(*)) // (2 * count(*)) / 100, max(loaded_at)
    FROM live_facts JOIN live_locations USING (location_key) GROUP BY facility ORDER BY 3 DESC, 2 LIMIT 8)
