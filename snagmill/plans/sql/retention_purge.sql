WITH expired AS (SELECT id FROM live_complaints WHERE expires_at <= timestamptz '2026-04-01 00:00:00+00')
SELECT *, rows_before - rows_deleted AS rows_after FROM (
    SELECT 'live_complaints' AS table_name, count(*) AS rows_before,
        count(*) FILTER (id IN (FROM expired)) AS rows_deleted FROM live_complaints
    UNION ALL SELECT 'live_facts', count(*), count(*) FILTER (complaint_id IN (FROM expired)) FROM live_facts
    UNION ALL SELECT 'refresh_queue', count(*), count(*) FILTER (complaint_id IN (FROM expired)) FROM refresh_queue
    UNION ALL SELECT 'rate_counters', count(*), count(*) FILTER (window_start < timestamptz '2026-03-31 00:00:00+00')
        FROM rate_counters)
