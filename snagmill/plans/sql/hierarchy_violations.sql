-- uses: clean_reports
WITH places AS (
    SELECT campus, zone, facility, floor, room, count(*) AS reports, max(observed_at) AS last_observed_at
    FROM clean_reports ANTI JOIN facility_master USING (campus, zone, facility, floor, room)
    GROUP BY ALL
)
SELECT p.campus, p.zone, p.facility, p.floor, p.room,
    ['campus', 'zone', 'facility', 'floor', 'room'][max(CASE
        WHEN m.campus IS NULL THEN 1 WHEN m.zone != p.zone THEN 2 WHEN m.facility != p.facility THEN 3
        WHEN m.floor != p.floor THEN 4 ELSE 5 END)] AS broken_level,
    reports, last_observed_at
FROM places p LEFT JOIN facility_master m ON m.campus = p.campus
GROUP BY ALL
