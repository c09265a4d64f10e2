-- uses: client_requests
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT client, request_id, received_at, row_number() OVER (PARTITION BY client ORDER BY request_id) AS turn
    FROM client_requests
), walk AS (
    SELECT client, turn, request_id, received_at AS opened, 1::bigint AS place FROM turns WHERE turn = 1
    UNION ALL
    SELECT turns.client, turns.turn, turns.request_id,
        if(received_at > opened + INTERVAL 60 SECONDS, received_at, opened),
        if(received_at > opened + INTERVAL 60 SECONDS, 1, place + 1)
    FROM walk JOIN turns ON turns.client = walk.client AND turns.turn = walk.turn + 1
)
SELECT request_id, opened AS window_start, place AS position, place <= 10 AS allowed FROM walk
