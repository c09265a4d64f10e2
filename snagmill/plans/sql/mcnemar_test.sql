-- uses: live_predictions
WITH counts AS (
    SELECT count(*) AS reports,
        count(*) FILTER (prediction = category AND predicted_category != category) AS b,
        count(*) FILTER (prediction IS DISTINCT FROM category AND predicted_category = category) AS c
    FROM live_complaints JOIN live_predictions USING (id) WHERE kind = 'report'
), tails AS (
    SELECT *, 2 * list_sum(list_transform(generate_series(0, least(b, c)),
        lambda k: exp(lgamma(b + c + 1) - lgamma(k + 1) - lgamma(b + c - k + 1) - (b + c) * ln(2)))) AS tail
    FROM counts
)
SELECT reports, b AS new_only_correct, c AS deployed_only_correct, if(tail < 1e-300, 0, least(1, tail)) AS p_value
FROM tails
