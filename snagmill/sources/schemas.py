"""Explicit schemas for the source tables. Schema inference is never used."""

SCHEMAS = {
    "complaints_raw": """
        complaint_id string, arrival_no bigint, event_id string, student_key string,
        complaint_text string, category string, template_group string, evaluation_fold int,
        campus string, zone string, facility string, facility_type string, floor string, room string,
        latitude double, longitude double, day_name string, hour int, observed_at string,
        impact_rating int, severity string, occupancy_pct int, humidity_pct int, recurring int,
        status string, resolution_hours double, has_image int, is_known_anomaly int,
        source_system string""",
    "service_events": """
        session_id string, route string, facility string, search_term string, dwell_seconds int,
        converted_to_report int, observed_at timestamp""",
    "facility_master": """
        campus string, zone string, facility string, facility_type string, floor string, room string,
        latitude double, longitude double""",
    "location_history": """
        location_key bigint, campus string, zone string, facility string, facility_type string,
        floor string, room string, latitude double, longitude double, valid_from timestamp,
        valid_to timestamp, is_current int, version_number int""",
    "submission_requests": """
        request_id bigint, received_at timestamp, forwarded_for string, real_ip string,
        content_type string, origin string, body string""",
    "rate_counters": "client_hash string, window_start timestamp, request_count int",
    "live_complaints": """
        id string, title string, complaint_text string, category string, predicted_category string,
        confidence double, zone string, facility string, floor_name string, room_name string,
        location_label string, impact_rating int, anonymous boolean, reporter_alias_hash string,
        duplicate_count int, incident_id string, predicted_risk string, resolution_hours double,
        image_sha256 string, image_mime string, status string, observed_at timestamp,
        created_at timestamp, expires_at timestamp""",
    "live_locations": """
        location_key bigint, zone string, facility string, floor_name string, room_name string""",
    "live_facts": """
        complaint_id string, location_key bigint, category string, impact_rating int,
        predicted_risk string, observed_at timestamp, loaded_at timestamp""",
    "refresh_queue": "complaint_id string, enqueued_at timestamp, processed_at timestamp",
    "evidence_images": "image_id bigint, label string, content binary",
    "image_uploads": "request_id bigint, image string",
    "stop_words": "word string",
}


def get_column_names(table: str) -> list[str]:
    """Return the column names of a source table in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(",")]
