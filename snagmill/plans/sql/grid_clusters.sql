-- uses: clean_reports
WITH placed AS (
    SELECT complaint_id,
        (latitude - min(latitude) OVER ()) / nullif((max(latitude) OVER () - min(latitude) OVER ()) / 6, 0) AS lat,
        (longitude - min(longitude) OVER ()) / nullif((max(longitude) OVER () - min(longitude) OVER ()) / 6, 0) AS lon
    FROM clean_reports
)
SELECT complaint_id, (6 * least(5, greatest(0, ceil(lat) - 1)) + least(5, greatest(0, ceil(lon) - 1)))::int AS cell,
    count(*) OVER (PARTITION BY cell) AS cell_reports, if(cell_reports >= 8, cell, -1) AS cluster
FROM placed
