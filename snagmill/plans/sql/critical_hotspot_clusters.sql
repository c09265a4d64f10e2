-- uses: clean_reports
WITH RECURSIVE critical AS (FROM clean_reports WHERE severity = 'Critical'), near AS MATERIALIZED (
    SELECT a.complaint_id, b.complaint_id AS other FROM critical a JOIN critical b
    ON (a.latitude - b.latitude) * (a.latitude - b.latitude)
        + (a.longitude - b.longitude) * (a.longitude - b.longitude) <= 1e-6
), counts AS (
    SELECT complaint_id, count(*) AS neighbours FROM near GROUP BY ALL
), from_core AS MATERIALIZED (
    FROM near JOIN counts USING (complaint_id) WHERE neighbours >= 8
), reached AS (
    SELECT DISTINCT min(complaint_id) AS seed, min(complaint_id) AS complaint_id FROM from_core GROUP BY other
    UNION
    SELECT seed, other FROM reached JOIN from_core USING (complaint_id)
)
SELECT complaint_id, neighbours,
    CASE WHEN neighbours >= 8 THEN 'core' WHEN min(seed) IS NULL THEN 'noise' ELSE 'border' END AS role,
    min(seed) AS cluster_id
FROM counts LEFT JOIN reached USING (complaint_id) GROUP BY 1, 2
