SELECT make_timestamp(epoch_us(observed_at))::date AS full_date, facility,
    count(*) AS service_sessions,
    coalesce(sum(converted_to_report), 0)::bigint AS report_conversions,
    coalesce(avg(dwell_seconds), 0) AS mean_dwell_seconds
FROM service_events WHERE facility IS NOT NULL AND observed_at IS NOT NULL
GROUP BY ALL
