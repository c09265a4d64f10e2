WITH live AS (
    SELECT zone, facility, floor_name AS floor, room_name AS room, count(*) AS live_reports
    FROM live_complaints GROUP BY ALL
)
SELECT zone, facility, floor, room,
    if(facility IN (SELECT facility FROM facility_master), 'unknown_place', 'unknown_facility') AS finding, live_reports
FROM live ANTI JOIN facility_master USING (zone, facility, floor, room)
UNION
SELECT zone, facility, floor, room, 'never_reported', 0
FROM facility_master ANTI JOIN live USING (zone, facility, floor, room)
