-- uses: clean_reports
SELECT ['CAMPUS', 'ZONE', 'FACILITY', 'FLOOR', 'ROOM'][depth] AS level, depth AS level_rank, campus,
    if(depth >= 2, zone, 'ALL') AS zone, if(depth >= 3, facility, 'ALL') AS facility,
    if(depth >= 4, floor, 'ALL') AS floor, if(depth >= 5, room, 'ALL') AS room, count(*) AS complaint_count
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS depth FROM clean_reports)
GROUP BY ALL
