-- uses: clean_reports
WITH counts AS (
    SELECT CASE grouping(category, facility, time_band)
            WHEN 3 THEN 'category' WHEN 5 THEN 'facility' WHEN 6 THEN 'time_band' ELSE 'all' END AS dimension,
        coalesce(category, facility, time_band, 'ALL') AS member, count(*) AS total, nullif(count(*), 0) AS n,
        count(*) FILTER (severity = 'Critical') AS critical, count(*) FILTER (status = 'Resolved') AS resolved,
        avg(resolution_hours) AS mean_resolution_hours
    FROM clean_reports GROUP BY GROUPING SETS (category, facility, time_band, ())
)
SELECT dimension, member, total AS complaint_count, critical AS critical_count, mean_resolution_hours,
    resolved / n AS resolved_rate,
    ((2 * greatest(0, 100 * n - 120 * critical - 28 * (n - resolved)) + n) // (2 * n))::int AS health_score,
    greatest(0, 100 * n - 105 * critical) / n AS severity_health_score
FROM counts
