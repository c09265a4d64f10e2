-- uses: live_report_words
WITH held AS (
    SELECT id, category, place, len(words) AS size, unnest(words) AS word FROM live_report_words
), overlap AS (
    SELECT a.id AS left_id, b.id AS right_id, a.category = b.category AS same_category, a.place = b.place AS same_place,
        count(*) AS shared, any_value(a.size + b.size) - count(*) AS total
    FROM held a JOIN held b ON a.word = b.word AND a.id < b.id
    WHERE a.category = b.category OR a.place = b.place
    GROUP BY 1, 2, 3, 4
)
SELECT left_id, right_id, same_category, same_place, shared / total AS jaccard,
    ((24 * same_category::int + 26 * same_place::int) * total + 50 * shared) / (100 * total) AS score
FROM overlap WHERE score >= 0.62
