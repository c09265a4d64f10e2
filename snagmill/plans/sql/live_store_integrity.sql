SELECT complaint_id, 'fact_without_report' AS problem FROM live_facts ANTI JOIN live_complaints ON id = complaint_id
UNION ALL SELECT complaint_id, 'queue_without_report' FROM refresh_queue ANTI JOIN live_complaints ON id = complaint_id
UNION ALL SELECT complaint_id, 'fact_without_location' FROM live_facts ANTI JOIN live_locations USING (location_key)
UNION ALL SELECT id, 'report_without_fact' FROM live_complaints ANTI JOIN live_facts ON id = complaint_id
UNION ALL SELECT id, 'report_not_queued' FROM live_complaints ANTI JOIN refresh_queue ON id = complaint_id
UNION ALL SELECT complaint_id, 'loaded_but_pending' FROM live_facts JOIN refresh_queue USING (complaint_id)
    WHERE processed_at IS NULL
UNION ALL SELECT id, 'stale_fact' FROM live_facts f JOIN live_complaints r ON id = complaint_id
    WHERE f.category != r.category OR f.impact_rating != r.impact_rating
       OR f.predicted_risk != r.predicted_risk OR f.observed_at != r.observed_at
