WITH classes AS (
    SELECT label, count(*) FILTER (category = label) AS support,
        count(*) FILTER (predicted_category = label) AS predicted,
        count(*) FILTER (category = predicted_category) AS correct,
        correct / greatest(1, predicted) AS p, correct / greatest(1, support) AS r,
        2 * correct / (support + predicted) AS f
    FROM (SELECT *, unnest(list_distinct([category, predicted_category])) AS label FROM live_complaints)
    GROUP BY label
), overall AS (
    SELECT sum(support)::bigint AS n, sum(correct)::bigint AS hits, sum(support * predicted) / (n * n) AS chance,
        [avg(p), avg(r), avg(f)] AS plain,
        [sum(p * support) / n, sum(r * support) / n, sum(f * support) / n] AS weighted
    FROM classes HAVING count(*) > 0
)
SELECT 'class' AS scope, label, support, predicted, correct, p AS precision, r AS recall, f AS f1,
    NULL::double AS accuracy, NULL::double AS kappa
FROM classes
UNION ALL
SELECT kind, 'ALL', n, n, hits, means[1], means[2], means[3], hits / n, (hits / n - chance) / nullif(1 - chance, 0)
FROM (SELECT *, unnest(['macro', 'weighted']) AS kind, unnest([plain, weighted]) AS means FROM overall)
