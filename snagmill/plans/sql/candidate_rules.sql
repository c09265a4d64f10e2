-- uses: rule_counts
SELECT antecedent, consequent, j / n AS support, j / a AS confidence, (j / a) / (c / n) AS lift,
    j / n - (a / n) * (c / n) AS leverage, (1 - c / n) / nullif(1 - j / a, 0) AS conviction
FROM rule_counts
