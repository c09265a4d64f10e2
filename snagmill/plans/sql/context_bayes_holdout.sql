-- uses: report_terms
WITH held AS (
    SELECT complaint_id, term FROM report_terms WHERE NOT contains(term, ' ')
    UNION ALL SELECT complaint_id, 'facility_type=' || facility_type FROM clean_reports
), numbers AS (
    SELECT complaint_id, unnest(range(4)) AS feature, unnest([hour, occupancy_pct, humidity_pct, impact_rating]) AS x
    FROM clean_reports
), training AS (
    SELECT complaint_id, category AS candidate FROM clean_reports WHERE evaluation_fold < 4
), words AS (
    SELECT term, histogram(candidate) AS holders FROM held JOIN training USING (complaint_id)
    GROUP BY term ORDER BY count(*) DESC, term LIMIT 3000
), classes AS (
    SELECT candidate, count(*) AS reports FROM training GROUP BY ALL
), chances AS (
    SELECT candidate, term, (coalesce(holders[candidate], 0) + 1) / (reports + 2) AS p
    FROM (SELECT *, unnest((SELECT list(candidate) FROM classes)) AS candidate FROM words)
    JOIN classes USING (candidate)
), curves AS (
    SELECT candidate, feature, avg(x) AS mean, greatest(1 / 12, var_pop(x)) AS variance
    FROM numbers JOIN training USING (complaint_id) GROUP BY ALL
), evidence AS (
    SELECT complaint_id, candidate, ln(p / (1 - p)) AS part FROM held JOIN chances USING (term)
    UNION ALL
    SELECT complaint_id, candidate, -(pow(x - mean, 2) / variance + ln(variance)) / 2
    FROM numbers JOIN curves USING (feature)
), scores AS (
    SELECT complaint_id, candidate, sum(part) + any_value(ln(reports) + absent) AS score
    FROM evidence JOIN classes USING (candidate)
    JOIN (SELECT candidate, sum(ln(1 - p)) AS absent FROM chances GROUP BY ALL) USING (candidate)
    GROUP BY ALL
)
SELECT complaint_id, category, first(candidate ORDER BY score DESC, candidate) AS predicted_category
FROM clean_reports LEFT JOIN scores USING (complaint_id) WHERE evaluation_fold = 4 GROUP BY ALL
