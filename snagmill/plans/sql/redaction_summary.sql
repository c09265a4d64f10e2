-- uses: redact_submissions
WITH texts AS (
    SELECT unnest(['title', 'text']) AS field, unnest([p.title, p.text]) AS sent,
        unnest([r.title, r.complaint_text]) AS kept
    FROM redact_submissions r JOIN judged_posts p USING (request_id)
), counts AS (
    SELECT field, marker, len(string_split(kept, marker)) - len(string_split(sent, marker)) AS added
    FROM (SELECT *, unnest(['[email removed]', '[phone removed]', '[student id removed]', '[identifier removed]'])
        AS marker FROM texts)
)
SELECT field, marker, count(*) FILTER (added > 0) AS posts, sum(added)::bigint AS replacements,
    posts / count(*) AS post_share
FROM counts GROUP BY field, marker
