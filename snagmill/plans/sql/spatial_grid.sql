-- uses: clean_reports
WITH placed AS (
    SELECT impact_rating,
        (latitude - min(latitude) OVER ()) / nullif((max(latitude) OVER () - min(latitude) OVER ()) / 8, 0) AS lat,
        (longitude - min(longitude) OVER ()) / nullif((max(longitude) OVER () - min(longitude) OVER ()) / 8, 0) AS lon
    FROM clean_reports
)
SELECT least(7, greatest(0, ceil(lat) - 1))::int AS lat_cell, least(7, greatest(0, ceil(lon) - 1))::int AS lon_cell,
    count(*) AS reports, avg(impact_rating) AS mean_impact
FROM placed GROUP BY ALL
