-- uses: classify_submissions triage_submissions
SELECT request_id, printf('RP-U%016X', request_id) AS id, r.title, complaint_text, t.category, predicted_category,
    confidence, zone, t.facility, floor_name, room_name, location_label, impact_rating, reporter_alias_hash,
    duplicate_count, if(duplicate_count > 0, printf('INC-%016X', request_id), NULL) AS incident_id,
    predicted_risk, resolution_hours, image_sha256, 'New' AS status, received_at AS observed_at,
    received_at + INTERVAL 8760 HOURS AS expires_at
FROM redact_submissions r JOIN triage_submissions t USING (request_id)
JOIN classify_submissions USING (request_id) JOIN judged_posts USING (request_id)
