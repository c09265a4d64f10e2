-- The confident rules with the counts of both periods: j both sides, a antecedent, c consequent, n all.
-- uses: itemset_counts
SELECT array_to_string(given.items, ' & ') AS antecedent, outcome.items[1] AS consequent, given.items,
    whole.reports AS j, given.reports AS a, outcome.reports AS c, whole.training_rows AS n,
    whole.later AS later_j, given.later AS later_a, outcome.later AS later_c, whole.later_rows AS later_n
FROM itemset_counts whole
JOIN itemset_counts given ON given.items = list_filter(whole.items, lambda item: item NOT LIKE 'Category=%')
JOIN itemset_counts outcome ON outcome.items = list_filter(whole.items, lambda item: item LIKE 'Category=%')
WHERE j > 0 AND 1000 * j >= 12 * n AND 4 * j >= a
  AND NOT (len(given.items) = 1 AND given.items[1] LIKE 'FacilityType=%')
