-- Each complaint's first row with its filled facility and its verdict.
-- uses: categories
WITH firsts AS (
    SELECT *, count(*) OVER (PARTITION BY complaint_id) AS copies
    FROM complaints_raw
    QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY arrival_no) = 1
), sole AS (
    SELECT campus, zone, floor, room, min(facility) AS implied
    FROM facility_master GROUP BY ALL HAVING count(DISTINCT facility) = 1
), filled AS (
    SELECT firsts.* REPLACE (coalesce(facility, implied) AS facility),
        CASE WHEN regexp_full_match(observed_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
             THEN try_cast(observed_at AS timestamptz) END AS instant
    FROM firsts LEFT JOIN sole USING (campus, zone, floor, room)
)
SELECT *, CASE
    WHEN (event_id || student_key || complaint_text || category || template_group || campus || zone
          || facility_type || floor || room || day_name || observed_at || severity || status || source_system
          || evaluation_fold || hour || impact_rating || humidity_pct || recurring || has_image
          || is_known_anomaly) IS NULL
      OR (isfinite(latitude) AND isfinite(longitude) AND isfinite(resolution_hours)) IS NOT TRUE
        THEN 'missing_value'
    WHEN instant IS NULL THEN 'bad_time'
    WHEN category NOT IN (SELECT category FROM categories)
      OR severity NOT IN ('Low', 'Medium', 'High', 'Critical') THEN 'bad_label'
    WHEN impact_rating NOT BETWEEN 1 AND 5 OR hour NOT BETWEEN 0 AND 23 OR evaluation_fold NOT BETWEEN 0 AND 4
      OR occupancy_pct NOT BETWEEN 0 AND 100 OR humidity_pct NOT BETWEEN 0 AND 100
      OR recurring NOT IN (0, 1) OR has_image NOT IN (0, 1) OR is_known_anomaly NOT IN (0, 1) THEN 'out_of_range'
    WHEN facility IS NULL THEN 'no_facility'
    ELSE 'accepted' END AS verdict
FROM filled
