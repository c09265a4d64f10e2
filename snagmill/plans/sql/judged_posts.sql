-- Each request with its parsed fields and its verdict.
-- uses: client_requests categories
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::json END AS post,
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$' AS padding,
        CASE WHEN split_part(content_type, ';', 1) IS DISTINCT FROM 'application/json' THEN 'content_type'
             WHEN origin NOT IN ('', 'https://reports.example') THEN 'origin' END AS header_flaw
    FROM client_requests
), fields AS (
    SELECT *,
        row_number() OVER (PARTITION BY header_flaw, client, window_start ORDER BY request_id) AS turn,
        regexp_replace(if(json_type(post, 'title') = 'VARCHAR', post ->> 'title', ''), padding, '', 'g') AS title,
        regexp_replace(if(json_type(post, 'text') = 'VARCHAR', post ->> 'text', ''), padding, '', 'g') AS text,
        regexp_replace(if(json_type(post, 'facility') = 'VARCHAR', post ->> 'facility', ''), padding, '', 'g')
            AS facility,
        post ->> 'category' AS category,
        try_cast(post ->> 'rating' AS double) AS rating,
        if(json_type(post, 'image') = 'VARCHAR', post ->> 'image', NULL) AS image_url,
        if(regexp_full_match(image_url, 'data:image/(webp|jpeg|png);base64,[A-Za-z0-9+/=]+'),
           try(from_base64(split_part(image_url, ',', 2))), NULL) AS image
    FROM parsed
)
SELECT *, CASE
    WHEN header_flaw IS NOT NULL THEN header_flaw
    WHEN turn > 10 THEN 'rate'
    WHEN json_type(post) IS DISTINCT FROM 'OBJECT' THEN 'body'
    WHEN length(regexp_replace(title, '[\x{10000}-\x{10FFFF}]', '..', 'g')) NOT BETWEEN 4 AND 100 THEN 'title'
    WHEN length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) NOT BETWEEN 12 AND 1200 THEN 'text'
    WHEN facility = '' THEN 'facility'
    WHEN (category IN (SELECT category FROM categories)) IS NOT TRUE THEN 'category'
    WHEN (rating IN (1, 2, 3, 4, 5)) IS NOT TRUE THEN 'rating'
    WHEN image_url IS NOT NULL AND (octet_length(image) <= 5000000) IS NOT TRUE THEN 'image'
    ELSE 'accepted' END AS verdict
FROM fields
