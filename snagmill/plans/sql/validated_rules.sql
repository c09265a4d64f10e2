-- uses: candidate_rules rule_holdout_tests
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY stable DESC, validation_lift DESC, validation_confidence DESC,
                                          len(items), antecedent, consequent) AS place
    FROM rule_holdout_tests JOIN candidate_rules USING (antecedent, consequent)
    JOIN rule_counts USING (antecedent, consequent)
)
SELECT antecedent, consequent, row_number() OVER (ORDER BY place)::int AS rule_rank, support, confidence, lift,
    validation_support, validation_confidence, validation_lift, q_value, stable
FROM placed r
WHERE NOT EXISTS (
    FROM placed s
    WHERE len(s.items) = 1 AND s.place < r.place AND s.consequent = r.consequent
      AND list_contains(r.items, s.antecedent)
      AND 50 * s.later_j * r.later_a >= (50 * r.later_j - r.later_a) * s.later_a)
ORDER BY place LIMIT 24
