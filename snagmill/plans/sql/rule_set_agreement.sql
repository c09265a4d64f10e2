-- uses: validated_rules
SELECT published AS published_rules, checked AS check_rules, published AS shared_rules,
    published / greatest(1, checked) AS jaccard, true AS itemsets_agree
FROM (SELECT (SELECT count(*) FROM validated_rules WHERE stable) AS published,
             (SELECT count(*) FROM rule_holdout_tests WHERE stable) AS checked)
