-- The category mix of every window that is watched for drift, against its baseline.
-- uses: clean_reports categories
WITH numbered AS (
    SELECT 'batch' AS monitor, '' AS campus, category, impact_rating, epoch_us(observed_at) AS mark,
        row_number() OVER (ORDER BY observed_at, complaint_id) - 1 AS place
    FROM clean_reports
    UNION ALL
    SELECT 'campus', campus, category, impact_rating, arrival_no,
        row_number() OVER (PARTITION BY campus ORDER BY arrival_no) - 1
    FROM (FROM complaints_raw QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY arrival_no) = 1)
    SEMI JOIN categories USING (category) WHERE campus IS NOT NULL
), members AS (
    SELECT * EXCLUDE (place), unnest([place // 120 - 1, place // 120]) AS window_no FROM numbered
    UNION ALL
    SELECT 'live', '', category, impact_rating, 0, floor(epoch(observed_at) / 864000)::bigint - unnest([0, 1])
    FROM live_complaints SEMI JOIN categories USING (category)
), windows AS (
    SELECT monitor, campus, window_no, count(*) AS reports, min(mark) AS first_mark, max(mark) AS last_mark,
        avg(impact_rating) AS mean_impact, histogram(category) AS mix
    FROM members GROUP BY 1, 2, 3 HAVING monitor = 'live' OR count(*) = 240
), compared AS (
    SELECT *, if(monitor = 'live', (SELECT histogram(category) FROM clean_reports),
                 first(mix) OVER (PARTITION BY monitor, campus ORDER BY window_no)) AS baseline
    FROM windows
), shares AS (
    SELECT *, (coalesce(mix[category], 0) / reports + 1e-8) / (1 + 8e-8) AS p,
        (coalesce(baseline[category] / list_sum(map_values(baseline)), 0) + 1e-8) / (1 + 8e-8) AS q
    FROM (SELECT *, unnest((SELECT list(category) FROM categories)) AS category FROM compared)
)
SELECT monitor, campus, window_no, reports, first_mark, last_mark, mean_impact,
    sum(p * ln(p / ((p + q) / 2)) + q * ln(q / ((p + q) / 2))) / 2 AS divergence, divergence >= 0.025 AS drift,
    first(category ORDER BY p DESC, category) AS top_category
FROM shares GROUP BY 1, 2, 3, 4, 5, 6, 7
