SELECT image_id, sha256(content) AS sha256, octet_length(content) AS byte_count,
    count(*) OVER (PARTITION BY content) AS copies, min(image_id) OVER (PARTITION BY content) AS first_image_id
FROM evidence_images WHERE octet_length(content) > 0
