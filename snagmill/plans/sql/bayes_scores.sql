-- The score of each candidate category for the reports of the fold after each training set.
-- uses: bayes_likelihoods
WITH evidence AS (
    SELECT last_fold, complaint_id, category, sum(weight * log_likelihood) AS total
    FROM report_vectors JOIN bayes_likelihoods USING (last_fold, term) GROUP BY ALL
)
SELECT evaluation_fold, r.complaint_id, r.category, p.category AS candidate, log_prior + coalesce(total, 0) AS score
FROM clean_reports r JOIN bayes_priors p ON evaluation_fold = p.last_fold + 1
LEFT JOIN evidence e ON e.last_fold = p.last_fold AND e.complaint_id = r.complaint_id AND e.category = p.category
