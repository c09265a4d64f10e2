SELECT coalesce(facility, 'Unspecified') AS facility, category, count(*) AS reports,
    count(*) FILTER (predicted_risk IN ('CRITICAL', 'HIGH')) AS urgent_reports, avg(impact_rating) AS mean_rating,
    100 - 6 * (6 - mean_rating) - 8 * urgent_reports / reports AS health_score, max(loaded_at) AS refreshed_at
FROM live_facts LEFT JOIN live_locations USING (location_key)
GROUP BY 1, 2
