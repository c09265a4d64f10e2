-- Every set of up to three items, counted in the training and in the validation period.
-- uses: clean_reports
WITH baskets AS (
    SELECT complaint_id,
        row_number() OVER (ORDER BY observed_at, complaint_id) <= floor(count(*) OVER () * 0.7::double) AS training,
        ['FacilityType=' || facility_type, 'Time=' || time_band, 'Day=' || day_name, 'Occupancy=' || occupancy_band,
         'Humidity=' || humidity_band, 'Severity=' || severity, 'Source=' || source_system, 'Category=' || category]
            AS basket
    FROM clean_reports
), held AS (
    SELECT complaint_id, training, unnest(basket) AS item FROM baskets
), subsets AS (
    SELECT training, [item] AS items FROM held
    UNION ALL SELECT a.training, [a.item, b.item] FROM held a JOIN held b USING (complaint_id) WHERE a.item < b.item
    UNION ALL SELECT a.training, [a.item, b.item, c.item]
        FROM held a JOIN held b USING (complaint_id) JOIN held c USING (complaint_id)
        WHERE a.item < b.item AND b.item < c.item
)
SELECT items, count(*) FILTER (training) AS reports, count(*) FILTER (NOT training) AS later,
    (SELECT count(*) FROM baskets WHERE training) AS training_rows,
    (SELECT count(*) FROM baskets WHERE NOT training) AS later_rows
FROM subsets GROUP BY items
