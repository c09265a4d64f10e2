-- How often each report uses each word and word pair.
-- uses: clean_reports
WITH runs AS (
    SELECT complaint_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT complaint_id, regexp_split_to_array(complaint_clean, '[^a-z0-9]+') AS tokens FROM clean_reports)
), kept AS (
    SELECT *, lead(token) OVER (PARTITION BY complaint_id ORDER BY place) AS follower
    FROM runs WHERE length(token) >= 2 AND token NOT IN (SELECT word FROM stop_words)
)
SELECT complaint_id, term, count(*)::int AS term_count
FROM (SELECT complaint_id, unnest([token, token || ' ' || follower]) AS term FROM kept)
WHERE term IS NOT NULL GROUP BY ALL
