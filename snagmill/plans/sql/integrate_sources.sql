-- uses: integrated_reports
SELECT complaint_id, facility, full_date, impact_normalized, occupancy_standardized, humidity_standardized,
    service_sessions, report_conversions, mean_dwell_seconds
FROM integrated_reports
