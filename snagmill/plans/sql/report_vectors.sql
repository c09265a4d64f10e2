-- Every report's unit vector under each vocabulary.
-- uses: vocabularies
SELECT last_fold, complaint_id, term, term_count,
    raw / sqrt(sum(raw * raw) OVER (PARTITION BY last_fold, complaint_id)) AS weight
FROM (SELECT *, (1 + ln(term_count)) * idf AS raw FROM report_terms JOIN vocabularies USING (term))
