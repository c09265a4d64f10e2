-- The live reports with their normalised place and their distinct words.
SELECT *, trim(regexp_replace(lower(facility), '[^a-z0-9/-]+', ' ', 'g')) AS place,
    list_distinct(regexp_extract_all(lower(complaint_text), '[a-z0-9/-]{3,}')) AS words
FROM live_complaints
