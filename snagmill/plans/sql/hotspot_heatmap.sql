-- uses: clean_reports
WITH busiest AS (
    SELECT facility, row_number() OVER (ORDER BY count(*) DESC, facility)::int AS facility_rank
    FROM clean_reports GROUP BY facility QUALIFY facility_rank <= 5
), cells AS (
    SELECT facility, time_band, facility_rank, count(complaint_id) AS reports
    FROM (SELECT *, unnest(['8-10', '10-12', '12-2', '2-4', '4-7']) AS time_band FROM busiest)
    LEFT JOIN clean_reports USING (facility, time_band)
    GROUP BY ALL
)
SELECT *, greatest(1, ceil(5 * reports / greatest(1, max(reports) OVER ())))::int AS intensity FROM cells
