-- uses: categories
WITH sent AS (SELECT DISTINCT * FROM complaints_raw), broken AS (
    SELECT 'impact_range' AS rule, * FROM sent WHERE impact_rating NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'occupancy_range', * FROM sent WHERE occupancy_pct NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'humidity_range', * FROM sent WHERE humidity_pct NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'flag_domain', * FROM sent
        WHERE recurring NOT IN (0, 1) OR has_image NOT IN (0, 1) OR is_known_anomaly NOT IN (0, 1)
    UNION ALL SELECT 'category_domain', * FROM sent WHERE category NOT IN (SELECT category FROM categories)
    UNION ALL SELECT 'severity_mismatch', * FROM sent
        WHERE impact_rating BETWEEN 1 AND 5 AND severity != ['Critical', 'High', 'Medium', 'Low', 'Low'][impact_rating]
    UNION ALL SELECT 'not_null', * FROM (FROM sent EXCEPT FROM sent WHERE COLUMNS(*) IS NOT NULL)
    UNION ALL SELECT 'unique_id', * FROM sent QUALIFY count(*) OVER (PARTITION BY complaint_id) > 1
)
SELECT arrival_no, rule, complaint_id FROM broken
