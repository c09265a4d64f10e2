-- uses: clean_reports
WITH test AS (FROM clean_reports WHERE evaluation_fold = 4), rest AS (FROM clean_reports WHERE evaluation_fold != 4)
SELECT (SELECT count(DISTINCT complaint_clean) FROM test) AS test_texts,
    (SELECT count(DISTINCT complaint_clean) FROM test SEMI JOIN rest USING (complaint_clean)) AS shared_texts,
    (SELECT count(DISTINCT complaint_clean) FROM test SEMI JOIN rest USING (complaint_clean))
        / (SELECT greatest(1, count(DISTINCT complaint_clean)) FROM test) AS text_overlap_rate,
    (SELECT count(DISTINCT template_group) FROM test SEMI JOIN rest USING (template_group)) AS shared_template_groups
