-- uses: clean_reports
SELECT complaint_id AS id, category, facility || ' · ' || room AS location, observed_at, impact_rating AS rating,
    status, complaint_clean AS text, 'batch' AS origin
FROM clean_reports
UNION ALL
SELECT id, category, location_label, observed_at, impact_rating, status, complaint_text, 'live'
FROM live_complaints
WHERE expires_at > timestamptz '2026-04-01 00:00:00+00' AND id NOT IN (SELECT complaint_id FROM clean_reports)
