-- uses: bayes_scores
SELECT complaint_id, category, first(candidate ORDER BY score DESC, candidate) AS predicted_category,
    exp(max(score)) / sum(exp(score)) AS probability
FROM bayes_scores WHERE evaluation_fold = 4 GROUP BY ALL
