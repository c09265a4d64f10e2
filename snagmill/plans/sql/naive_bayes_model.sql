-- uses: bayes_likelihoods
SELECT category, term, idf, log_prior, log_likelihood FROM bayes_likelihoods WHERE last_fold = 4
