-- uses: judged_posts
WITH described AS (
    SELECT *, text
        .regexp_replace('[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}', '[email removed]', 'gi')
        .regexp_replace('(?:\+91[-\s]?)?[6-9]\d{9}', '[phone removed]', 'gi')
        .regexp_replace('\b(?:roll|enrol(?:lment)?)\s*(?:no\.?|number)?\s*[:#-]?\s*[A-Z0-9/-]{5,}\b',
                        '[student id removed]', 'gi') AS description,
        lower(regexp_replace(if(json_type(post, 'reporterName') = 'VARCHAR', post ->> 'reporterName', ''),
                             padding, '', 'g')) AS reporter
    FROM judged_posts WHERE verdict = 'accepted'
), redacted AS (
    -- Without look-around, the phone pattern consumes its borders and needs a second pass.
    SELECT *, list_transform([title, description], lambda field: regexp_replace(regexp_replace(regexp_replace(
        regexp_replace(field, '\b[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}\b', '[email removed]', 'gi'),
        '(^|\D)(?:\+?91[-\s]?)?[6-9]\d{9}(\D|$)', '\1[phone removed]\2', 'g'),
        '(^|\D)(?:\+?91[-\s]?)?[6-9]\d{9}(\D|$)', '\1[phone removed]\2', 'g'),
        '\b(?:\d{2}[A-Z]{2,5}\d{3,5}|[A-Z]{2,5}[-/]?\d{4,8})\b', '[identifier removed]', 'gi')) AS texts
    FROM described
)
SELECT request_id, texts[1] AS title, texts[2] AS complaint_text,
    if((post -> 'anonymous')::varchar = 'false' AND reporter != '', sha256('example-pepper:' || reporter), NULL)
        AS reporter_alias_hash,
    sha256(image) AS image_sha256
FROM redacted
