-- The vocabulary of each training set.
-- uses: report_terms training_sets
SELECT last_fold, term, count(*) AS documents, sum(term_count)::bigint AS occurrences,
    ln((1 + n) / (1 + count(*))) + 1 AS idf
FROM training_sets JOIN report_terms USING (complaint_id)
GROUP BY last_fold, term, n HAVING count(*) >= 2
QUALIFY row_number() OVER (PARTITION BY last_fold ORDER BY sum(term_count) DESC, term) <= 4500
