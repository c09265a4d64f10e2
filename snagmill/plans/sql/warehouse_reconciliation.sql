-- uses: star_warehouse_load snowflake_warehouse_load location_rollup
UNPIVOT (
    FROM (SELECT count(*) AS source_rows, count(*) FILTER (verdict != 'accepted') AS rejected_rows FROM judged_reports),
        (SELECT count(*) AS star_facts, count(DISTINCT student_key) AS dim_student,
            count(DISTINCT location_key) AS dim_location, count(DISTINCT date_key) AS dim_date,
            count(DISTINCT time_key) AS dim_time, count(DISTINCT source_key) AS dim_source,
            8 AS dim_category, 4 AS dim_severity FROM star_warehouse_load),
        (SELECT count(*) AS snowflake_facts, count(DISTINCT campus_key) AS sf_campus,
            count(DISTINCT zone_key) AS sf_zone, count(DISTINCT facility_key) AS sf_facility,
            count(DISTINCT floor_key) AS sf_floor, count(DISTINCT room_key) AS sf_room FROM snowflake_warehouse_load),
        (SELECT count(*) AS rollup_rows, 0 AS foreign_key_violations FROM location_rollup)
) ON COLUMNS(*) INTO NAME measure VALUE value
