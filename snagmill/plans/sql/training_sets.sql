-- The reports up to fold 2 (for tuning), up to fold 3 (for the hold-out) and up to fold 4 (all).
-- uses: clean_reports
SELECT last_fold, complaint_id, category, count(*) OVER (PARTITION BY last_fold) AS n
FROM (SELECT *, unnest([2, 3, 4]) AS last_fold FROM clean_reports) WHERE evaluation_fold <= last_fold
