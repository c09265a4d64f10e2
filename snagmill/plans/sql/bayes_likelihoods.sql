-- The Naive Bayes model of each training set.
-- uses: report_vectors bayes_priors
WITH sums AS (
    SELECT last_fold, category, term, sum(weight) AS total
    FROM training_sets JOIN report_vectors USING (last_fold, complaint_id) GROUP BY ALL
)
SELECT last_fold, category, term, idf, log_prior,
    ln((coalesce(total, 0) + 0.45) / sum(coalesce(total, 0) + 0.45) OVER (PARTITION BY last_fold, category))
        AS log_likelihood
FROM bayes_priors JOIN vocabularies USING (last_fold) LEFT JOIN sums USING (last_fold, category, term)
