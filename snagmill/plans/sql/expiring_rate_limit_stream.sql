-- uses: client_requests
WITH clocked AS (
    SELECT request_id, window_start, sha256('example-pepper:' || client) AS client_hash,
        epoch_us(max(received_at) OVER (ORDER BY request_id)) - epoch_us(window_start) AS age,
        epoch_us(max(received_at) OVER ()) - epoch_us(window_start) AS final_age
    FROM client_requests
), raised AS (
    SELECT request_id, coalesce(request_count, 0)
        + row_number() OVER (PARTITION BY client_hash, window_start ORDER BY request_id) AS request_count
    FROM clocked LEFT JOIN rate_counters USING (client_hash, window_start) WHERE age <= 86400000000
)
SELECT request_id, window_start, request_count,
    CASE WHEN request_count IS NULL THEN 'expired' WHEN request_count <= 10 THEN 'allowed' ELSE 'refused' END AS verdict,
    age >= 60000000 AS late, final_age <= 86400000000 AS counter_kept
FROM clocked LEFT JOIN raised USING (request_id)
