-- uses: clean_reports
SELECT full_date, campus, zone, facility, floor, room, category, severity, time_band,
    count(*) AS complaint_count, avg(impact_rating) AS mean_impact, avg(resolution_hours) AS mean_resolution_hours,
    count(*) FILTER (status != 'Resolved') AS unresolved_count
FROM clean_reports GROUP BY ALL
