-- uses: report_vectors
SELECT complaint_id, term, term_count, weight FROM report_vectors WHERE last_fold = 4
