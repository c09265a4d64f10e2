-- uses: judged_reports
SELECT complaint_id, arrival_no, copies, facility, verdict FROM judged_reports
