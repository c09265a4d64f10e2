-- The log prior of each category in each training set.
-- uses: training_sets
SELECT last_fold, category, ln(count(*) / n) AS log_prior FROM training_sets GROUP BY last_fold, category, n
