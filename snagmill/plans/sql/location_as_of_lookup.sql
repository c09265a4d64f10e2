-- uses: clean_reports
WITH versions AS (
    SELECT complaint_id, observed_at, h.location_key, h.version_number, h.facility_type, h.is_current,
        valid_from <= observed_at AND (valid_to IS NULL OR valid_to >= observed_at) AS fits
    FROM clean_reports LEFT JOIN location_history h USING (campus, zone, facility, floor, room)
)
SELECT complaint_id, observed_at,
    arg_max(location_key, version_number) FILTER (fits) AS location_key,
    max(version_number) FILTER (fits) AS version_number,
    arg_max(facility_type, version_number) FILTER (fits) AS facility_type,
    arg_max(location_key, version_number) FILTER (is_current = 1) AS current_location_key
FROM versions GROUP BY ALL
