-- uses: clean_reports
SELECT complaint_id, if(evaluation_fold = 4, 'test', 'development') AS subset,
    format('''{}'',{},{},{},{},{},{}', complaint_clean,
           if(regexp_full_match(facility_type, '[A-Za-z0-9_-]+'), facility_type, chr(39) || replace(replace(replace(
               regexp_replace(facility_type, '([\\''])', '\\\1', 'g'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t')
               || chr(39)),
           hour, occupancy_pct, humidity_pct,
           impact_rating, replace(category, ' ', '_')) AS line
FROM clean_reports
