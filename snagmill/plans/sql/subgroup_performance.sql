-- uses: naive_bayes_holdout
WITH members AS (
    SELECT h.category, predicted_category, unnest(['source_system', 'facility_type', 'all']) AS attribute,
        unnest([source_system, facility_type, 'all']) AS subgroup
    FROM naive_bayes_holdout h JOIN clean_reports USING (complaint_id)
), classes AS (
    SELECT attribute, subgroup, label, count(*) FILTER (category = label) AS truths,
        count(*) FILTER (predicted_category = label) AS guesses, count(*) FILTER (category = predicted_category) AS hits
    FROM (SELECT *, unnest(list_distinct([category, predicted_category])) AS label FROM members) GROUP BY ALL
), scores AS (
    SELECT attribute, subgroup, sum(truths)::bigint AS support, sum(hits) / sum(truths) AS accuracy,
        avg(2 * hits / (truths + guesses)) AS macro_f1
    FROM classes GROUP BY ALL
)
SELECT *, macro_f1 - (SELECT macro_f1 FROM scores WHERE attribute = 'all') AS macro_f1_gap
FROM scores WHERE attribute != 'all'
