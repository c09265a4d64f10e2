-- uses: clean_reports
WITH held AS (
    SELECT complaint_id, unnest(range(8)) AS place,
        unnest(['category', 'facility_type', 'time_band', 'day_name', 'occupancy_band', 'humidity_band', 'severity',
                'source_system']) AS field,
        unnest([category, facility_type, time_band, day_name, occupancy_band, humidity_band, severity,
                source_system]) AS member
    FROM clean_reports
), margins AS (
    SELECT place, field, member, count(*) AS total, (SELECT count(*) FROM clean_reports) AS n FROM held GROUP BY 1, 2, 3
), observed AS (
    SELECT [a.field, a.member, b.field, b.member] AS cell, count(*) AS seen
    FROM held a JOIN held b USING (complaint_id) GROUP BY ALL
), pairs AS (
    SELECT a.field AS left_field, b.field AS right_field, [a.place, b.place] AS places, a.n, greatest(1, a.n - 1) AS d,
        count(DISTINCT a.member) AS r, count(DISTINCT b.member) AS k,
        sum(pow(coalesce(seen, 0) - a.total * b.total / a.n, 2) / (a.total * b.total / a.n)) AS chi_square
    FROM margins a JOIN margins b ON a.place < b.place
    LEFT JOIN observed ON cell = [a.field, a.member, b.field, b.member]
    GROUP BY ALL
)
SELECT left_field, right_field, chi_square,
    sqrt(greatest(0, chi_square / n - (r - 1) * (k - 1) / d)
         / greatest(1e-9, least(r - pow(r - 1, 2) / d, k - pow(k - 1, 2) / d) - 1)) AS cramers_v
FROM pairs ORDER BY cramers_v DESC, places LIMIT 18
