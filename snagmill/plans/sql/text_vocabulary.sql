-- uses: vocabularies
SELECT term, (row_number() OVER (ORDER BY term) - 1)::int AS term_index, documents, occurrences, idf
FROM vocabularies WHERE last_fold = 4
