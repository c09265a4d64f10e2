-- uses: merged_report_feed
SELECT * EXCLUDE (origin) FROM merged_report_feed
WHERE observed_at >= (SELECT max(observed_at) FROM merged_report_feed) - INTERVAL 720 HOURS
  AND contains(lower(concat_ws(' ', id, category, location, text)), 'connect')
  AND contains(lower(location), 'lab') AND category = 'Network'
