-- uses: health_mart
SELECT * FROM health_mart WHERE category = 'Network'
