-- uses: client_requests
SELECT client_hash, window_start, sum(request_count)::bigint AS request_count,
    greatest(0, sum(request_count) - 10)::bigint AS over_limit
FROM (FROM rate_counters UNION ALL SELECT sha256('example-pepper:' || client), window_start, 1 FROM client_requests)
GROUP BY ALL
