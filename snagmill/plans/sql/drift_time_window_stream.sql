-- uses: category_windows
SELECT to_timestamp(window_no * 864000) AS window_start, to_timestamp((window_no + 2) * 864000) AS window_end,
    reports, divergence, drift, top_category, mean_impact
FROM category_windows WHERE monitor = 'live'
