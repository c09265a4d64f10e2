-- uses: clean_reports
SELECT zone, facility, floor, room, category, count(*) AS complaint_count
FROM clean_reports WHERE facility = 'Quillmere Computing Lab' GROUP BY ALL
