-- uses: category_windows
SELECT campus, window_no, first_mark AS first_arrival_no, last_mark AS last_arrival_no, divergence, drift, top_category
FROM category_windows WHERE monitor = 'campus'
