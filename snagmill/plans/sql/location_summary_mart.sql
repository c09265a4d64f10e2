-- uses: clean_reports
SELECT campus, zone, facility,
    count(*) AS complaint_count, avg(resolution_hours) AS mean_resolution_hours, avg(impact_rating) AS mean_impact
FROM clean_reports GROUP BY ALL
