-- The distinct requests with their client and minute.
SELECT DISTINCT *,
    coalesce(nullif(trim(split_part(forwarded_for, ',', 1)), ''), nullif(real_ip, ''), 'local') AS client,
    to_timestamp(epoch_us(received_at) // 60000000 * 60) AS window_start
FROM submission_requests
