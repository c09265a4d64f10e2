-- uses: clean_reports
WITH missing AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM complaints_raw) ON COLUMNS(*) INTO NAME field VALUE cells
), still_missing AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM clean_reports) ON COLUMNS(*) INTO NAME field VALUE cells
)
SELECT 'raw_rows' AS metric, count(*)::double AS value FROM complaints_raw
UNION ALL SELECT 'duplicates_removed', count(*) - count(DISTINCT complaint_id) FROM complaints_raw
UNION ALL SELECT 'rejected_rows', count(*) FROM judged_reports WHERE verdict != 'accepted'
UNION ALL SELECT 'clean_rows', count(*) FROM clean_reports
UNION ALL SELECT 'missing_before:' || field, cells FROM missing WHERE cells > 0
UNION ALL SELECT 'missing_after', sum(cells) FROM still_missing
UNION ALL SELECT 'unique_text_rate', count(DISTINCT complaint_clean) / nullif(count(*), 0) FROM clean_reports
UNION ALL SELECT 'hierarchy_valid_rate', avg(([campus, zone, facility, floor, room] IN (
    SELECT [campus, zone, facility, floor, room] FROM facility_master))::int) FROM clean_reports
UNION ALL SELECT 'weekday_consistency_rate', avg((clean_reports.day_name = judged_reports.day_name)::int)
    FROM clean_reports JOIN judged_reports USING (complaint_id)
