SELECT CASE grouping(route, search_term) WHEN 1 THEN 'route' WHEN 2 THEN 'search' ELSE 'total' END AS section,
    coalesce(route, search_term, 'ALL') AS name, count(*) AS events,
    coalesce(sum(converted_to_report), 0)::bigint AS conversions, conversions / nullif(events, 0) AS conversion_rate,
    avg(dwell_seconds) AS mean_dwell_seconds
FROM service_events GROUP BY GROUPING SETS (route, search_term, ())
HAVING grouping(route, search_term) = 3 OR coalesce(route, search_term) IS NOT NULL
