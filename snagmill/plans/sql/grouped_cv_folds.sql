-- uses: clean_reports
WITH families AS (
    SELECT template_group, first(category ORDER BY n DESC, category) AS main_category, sum(n)::bigint AS reports
    FROM (SELECT template_group, category, count(*) AS n FROM clean_reports WHERE evaluation_fold < 4 GROUP BY ALL)
    GROUP BY ALL
)
SELECT *, ((row_number() OVER (ORDER BY main_category, reports DESC, template_group) - 1) % 4)::int AS cv_fold
FROM families
