-- The exported model's verdict on each accepted post and each live report.
-- uses: redact_submissions naive_bayes_model temperature_calibration
WITH texts AS (
    SELECT kind, id, regexp_extract_all(lower(title || ' ' || complaint_text), '[a-z0-9/-]+') AS tokens FROM (
        SELECT 'post' AS kind, request_id::varchar AS id, title, complaint_text FROM redact_submissions
        UNION ALL SELECT 'report', id, title, complaint_text FROM live_complaints)
), terms AS (
    SELECT kind, id,
        unnest(tokens || list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])) AS term
    FROM texts
), evidence AS (
    SELECT kind, id, category, sum(tf * idf * log_likelihood) / sqrt(sum(pow(tf * idf, 2))) AS total
    FROM (SELECT *, 1 + ln(count(*)) AS tf FROM terms GROUP BY ALL) JOIN naive_bayes_model USING (term)
    GROUP BY ALL
), scores AS (
    SELECT kind, id, category, log_prior + coalesce(total, 0) AS score,
        exp(score / (SELECT temperature FROM temperature_calibration WHERE best)) AS odds
    FROM texts LEFT JOIN bayes_priors ON last_fold = 4 LEFT JOIN evidence USING (kind, id, category)
)
SELECT kind, id, first(category ORDER BY score DESC, category) AS prediction,
    round(100 * max(odds) / sum(odds), 1) AS confidence
FROM scores GROUP BY ALL
