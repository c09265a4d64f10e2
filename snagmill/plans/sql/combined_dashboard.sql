-- uses: dashboard_analytics live_analytics
WITH counts AS (
    SELECT name AS category, reports AS batch_count,
        (SELECT count(*) FROM live_facts WHERE live_facts.category = name) AS live_count
    FROM dashboard_analytics WHERE section = 'category'
)
SELECT *, batch_count + live_count AS total_count,
    100 * total_count / nullif((SELECT count(*) FROM clean_reports) + (SELECT count(*) FROM live_facts), 0)
        AS share_pct,
    coalesce((SELECT round(value) FROM live_analytics WHERE section = 'total'),
             (SELECT value FROM dashboard_analytics WHERE section = 'summary' AND name = 'health_score'))::int
        AS health_score,
    coalesce((SELECT name FROM live_analytics WHERE section = 'hotspot' ORDER BY reports DESC, name LIMIT 1),
             (SELECT name FROM dashboard_analytics WHERE section = 'hotspot' ORDER BY reports DESC, name LIMIT 1))
        AS leading_hotspot
FROM counts
