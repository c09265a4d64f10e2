-- uses: category_windows
SELECT window_no, make_timestamptz(first_mark) AS first_observed_at, make_timestamptz(last_mark) AS last_observed_at,
    divergence, drift, top_category, mean_impact
FROM category_windows WHERE monitor = 'batch'
