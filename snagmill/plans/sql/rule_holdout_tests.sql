-- uses: rule_counts
WITH kept AS (
    SELECT antecedent, consequent, later_j AS j, later_a AS a, later_c AS c, later_n AS n FROM rule_counts r
    WHERE later_j > 0 AND 1000 * later_j >= 6 * later_n AND 5 * later_j >= later_a
      AND 100 * later_j * later_n >= 106 * later_a * later_c
      AND 100 * abs(later_j * r.a - r.j * later_a) <= 22 * r.a * later_a
), tails AS (
    SELECT antecedent, consequent, j / n AS validation_support, j / a AS validation_confidence,
        j * n / (a * c) AS validation_lift,
        sum(exp(lgamma(a + 1) + lgamma(n - a + 1) + lgamma(c + 1) + lgamma(n - c + 1) - lgamma(n + 1)
            - lgamma(k + 1) - lgamma(a - k + 1) - lgamma(c - k + 1) - lgamma(n - a - c + k + 1))) AS tail
    FROM (SELECT *, unnest(generate_series(j, least(a, c))) AS k FROM kept) GROUP BY ALL
), ranked AS (
    SELECT * EXCLUDE (tail), if(tail < 1e-300, 0, tail) AS p_value,
        row_number() OVER (ORDER BY tail) AS place, count(*) OVER () AS tests
    FROM tails
)
SELECT * EXCLUDE (place, tests), least(1, min(p_value * tests / place) OVER (ORDER BY place DESC)) AS q_value,
    q_value <= 0.05 AS stable
FROM ranked
