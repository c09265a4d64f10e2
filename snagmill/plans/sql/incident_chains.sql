-- uses: duplicate_report_pairs
WITH RECURSIVE ordered AS (
    SELECT id, row_number() OVER (ORDER BY observed_at, id) AS place FROM live_complaints
), links AS MATERIALIZED (
    SELECT later.id, count(*) AS earlier_matches, first(earlier.id ORDER BY score DESC, earlier.place DESC) AS parent_id
    FROM (SELECT unnest([left_id, right_id]) AS one, unnest([right_id, left_id]) AS other, score
          FROM duplicate_report_pairs)
    JOIN ordered later ON later.id = one JOIN ordered earlier ON earlier.id = other
    WHERE earlier.place < later.place GROUP BY later.id
), walk AS (
    SELECT id, 0::bigint AS earlier_matches, NULL::varchar AS parent_id, id AS root_id, 0 AS depth
    FROM live_complaints ANTI JOIN links USING (id)
    UNION ALL
    SELECT links.*, root_id, depth + 1 FROM walk JOIN links ON links.parent_id = walk.id
)
SELECT *, if(depth > 0, 'INC-' || root_id, NULL) AS incident_id FROM walk
