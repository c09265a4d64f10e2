SELECT complaint_id, arrival_no, false AS malformed, * EXCLUDE (complaint_id, arrival_no) FROM complaints_raw
