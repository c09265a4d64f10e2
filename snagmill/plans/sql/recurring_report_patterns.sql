-- A closed set is known by the reports that hold it: one bit per report.
-- uses: report_terms
WITH RECURSIVE held AS (
    SELECT complaint_id, 'Word=' || term AS item FROM report_terms WHERE NOT contains(term, ' ')
    UNION ALL
    SELECT complaint_id,
        unnest(['FacilityType=' || facility_type, 'Time=' || time_band, 'Day=' || day_name,
            'Occupancy=' || occupancy_band, 'Humidity=' || humidity_band, 'Severity=' || severity,
            'Source=' || source_system, 'Category=' || category])
    FROM clean_reports
), frequent AS (
    SELECT item FROM held GROUP BY item HAVING 1000 * count(*) >= 12 * (SELECT count(*) FROM clean_reports)
), items AS MATERIALIZED (
    SELECT item, string_agg(IF(held.item IS NULL, '0', '1'), '' ORDER BY complaint_id)::bit AS bits
    FROM frequent CROSS JOIN clean_reports LEFT JOIN held USING (item, complaint_id) GROUP BY item
), covers AS (
    SELECT bits AS holders FROM items
    UNION
    SELECT holders & bits FROM covers, items WHERE 1000 * bit_count(holders & bits) >= 12 * bit_length(bits)
)
SELECT string_agg(item, ' & ' ORDER BY item) AS itemset, count(*)::int AS item_count,
    bit_count(holders) AS reports, bit_count(holders) / bit_length(holders) AS support
FROM covers JOIN items ON holders & bits = holders GROUP BY holders
