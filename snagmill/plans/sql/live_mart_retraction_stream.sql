-- uses: triage_submissions
WITH facts AS (
    SELECT coalesce(l.facility, 'Unspecified') AS facility, f.category, f.impact_rating, f.predicted_risk, loaded_at,
        expires_at
    FROM live_facts f LEFT JOIN live_locations l USING (location_key) LEFT JOIN live_complaints ON id = complaint_id
    UNION ALL
    SELECT t.facility, t.category, impact_rating, predicted_risk, received_at, received_at + to_hours(365 * 24)
    FROM triage_submissions t JOIN judged_posts USING (request_id)
)
SELECT facility, category, count(*) FILTER (kept) AS reports, count(*) FILTER (NOT kept) AS purged_reports,
    count(*) FILTER (kept AND predicted_risk IN ('CRITICAL', 'HIGH')) AS urgent_reports,
    avg(impact_rating) FILTER (kept) AS mean_rating,
    100 - 6 * (6 - mean_rating) - 8 * urgent_reports / reports AS health_score,
    max(loaded_at) FILTER (kept) AS refreshed_at
FROM (SELECT *, coalesce(expires_at > timestamptz '2026-04-01 00:00:00+00', true) AS kept FROM facts)
GROUP BY 1, 2 HAVING reports > 0
