-- uses: bayes_scores
WITH losses AS (
    SELECT step, complaint_id, -ln(greatest(1e-15, sum(if(candidate = category, odds, 0)) / sum(odds))) AS loss
    FROM (SELECT *, exp(score / (0.5 + step / 10)) AS odds
          FROM (SELECT *, unnest(range(26)) AS step FROM bayes_scores WHERE evaluation_fold = 3))
    GROUP BY ALL
)
SELECT step::int AS step, 0.5 + step / 10 AS temperature, avg(loss) AS log_loss,
    if(avg(loss) IS NULL, step = 5, row_number() OVER (ORDER BY avg(loss), step) = 1) AS best
FROM range(26) AS steps (step) LEFT JOIN losses USING (step) GROUP BY step
