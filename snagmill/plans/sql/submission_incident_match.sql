-- uses: redact_submissions live_report_words
WITH posts AS (
    SELECT request_id, category, trim(regexp_replace(lower(facility), '[^a-z0-9/-]+', ' ', 'g')) AS place,
        list_distinct(regexp_extract_all(lower(complaint_text), '[a-z0-9/-]{3,}')) AS words
    FROM redact_submissions JOIN judged_posts USING (request_id)
), overlap AS (
    SELECT request_id, id, observed_at, incident_id,
        24 * (p.category = r.category)::int + 26 * (p.place = r.place)::int AS points,
        count(*) AS shared, any_value(p.size + r.size) - count(*) AS total
    FROM (SELECT *, len(words) AS size, unnest(words) AS word FROM posts) p
    JOIN (SELECT *, len(words) AS size, unnest(words) AS word FROM live_report_words) r USING (word)
    WHERE expires_at > timestamptz '2026-04-01 00:00:00+00' AND (p.category = r.category OR p.place = r.place)
    GROUP BY 1, 2, 3, 4, 5
), best AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS matches
    FROM (SELECT *, (points * total + 50 * shared) / (100 * total) AS score FROM overlap) WHERE score >= 0.62
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY score DESC, observed_at DESC, id) = 1
)
SELECT request_id, coalesce(matches, 0) AS match_count, id AS best_match_id, score AS best_score,
    coalesce(incident_id, 'INC-' || id) AS incident_id
FROM posts LEFT JOIN best USING (request_id)
