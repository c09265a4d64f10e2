-- uses: health_mart
WITH first_delivery AS (
    SELECT full_date, count(*) AS reports FROM clean_reports
    WHERE coalesce(arrival_no < (SELECT min(arrival_no) FROM clean_reports WHERE full_date >= '2026-03-25'), true)
    GROUP BY ALL
)
SELECT full_date,
    CASE WHEN reports IS NULL THEN 'added' WHEN reports = sum(complaint_count) THEN 'kept' ELSE 'replaced' END AS action,
    coalesce(reports, 0) AS reports_before, sum(complaint_count)::bigint AS reports_after, count(*) AS mart_rows,
    sum(unresolved_count)::bigint AS unresolved_count,
    sum(mean_impact * complaint_count) / sum(complaint_count) AS mean_impact,
    sum(mean_resolution_hours * complaint_count) / sum(complaint_count) AS mean_resolution_hours
FROM health_mart LEFT JOIN first_delivery USING (full_date) GROUP BY full_date, reports
