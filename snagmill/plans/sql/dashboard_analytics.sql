-- uses: clean_reports categories
WITH totals AS (
    SELECT count(*) AS total, nullif(count(*), 0) AS n, count(*) FILTER (severity = 'Critical') AS critical,
        count(*) FILTER (status IN ('Open', 'Verified', 'In Progress', 'Escalated')) AS unresolved,
        avg(resolution_hours) AS mean_hours
    FROM clean_reports
)
SELECT 'summary' AS section, 'critical' AS name, critical AS reports, 100 * critical / n AS value FROM totals
UNION ALL SELECT 'summary', 'unresolved', unresolved, 100 * unresolved / n FROM totals
UNION ALL SELECT 'summary', 'mean_resolution_hours', total, mean_hours FROM totals
UNION ALL SELECT 'summary', 'health_score', total,
    round_even(greatest(0, 100 * total - 105 * critical - 24 * unresolved) / n, 0) FROM totals
UNION ALL SELECT 'status', status, count(*), 100 * count(*) / (SELECT n FROM totals) FROM clean_reports GROUP BY status
UNION ALL SELECT 'category', category, count(complaint_id), 100 * count(complaint_id) / (SELECT n FROM totals)
    FROM categories LEFT JOIN clean_reports USING (category) GROUP BY category
UNION ALL (SELECT 'hotspot', facility, count(*), 100 * count(*) / max(count(*)) OVER ()
    FROM clean_reports GROUP BY facility ORDER BY 3 DESC, 2 LIMIT 8)
