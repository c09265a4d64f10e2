-- uses: data_quality_report leakage_audit
SELECT metric AS check_name, value AS observed, threshold::double AS threshold,
    CASE WHEN if(is_minimum, value >= threshold, value <= threshold) THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM (FROM data_quality_report UNION ALL SELECT 'text_overlap_rate', text_overlap_rate FROM leakage_audit)
JOIN (VALUES ('missing_after', 0, false), ('weekday_consistency_rate', 1, true),
             ('hierarchy_valid_rate', 1, true), ('text_overlap_rate', 0.05, false)
) AS checks (metric, threshold, is_minimum) USING (metric)
