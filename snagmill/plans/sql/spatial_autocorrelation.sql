-- uses: clean_reports
WITH points AS (
    SELECT facility, latitude, longitude, count(*) AS reports, avg(impact_rating) AS mean_impact,
        row_number() OVER (ORDER BY facility, latitude, longitude) AS point, count(*) - avg(count(*)) OVER () AS z
    FROM clean_reports GROUP BY 1, 2, 3
), picks AS (
    SELECT a.point, b.point AS other FROM points a JOIN points b ON a.point != b.point
    QUALIFY row_number() OVER (PARTITION BY a.point ORDER BY
        (a.latitude - b.latitude) * (a.latitude - b.latitude)
        + (a.longitude - b.longitude) * (a.longitude - b.longitude), b.point) <= 4
), around AS (
    SELECT p.point, count(o.point)::int AS neighbours, coalesce(sum(o.z), 0) AS s
    FROM points p LEFT JOIN (FROM picks UNION SELECT other, point FROM picks) links ON links.point = p.point
    LEFT JOIN points o ON o.point = links.other GROUP BY p.point
)
SELECT facility, latitude, longitude, reports, mean_impact, neighbours,
    z * s / (var_pop(reports) OVER () + 1e-9) AS local_score,
    coalesce(count(*) OVER () * sum(z * s) OVER () / nullif(sum(neighbours) OVER () * sum(z * z) OVER (), 0), 0)
        AS global_moran
FROM points JOIN around USING (point)
