-- uses: integrated_reports
WITH timed AS (
    SELECT *, row_number() OVER (ORDER BY observed_at, complaint_id) AS place, count(*) OVER () AS n
    FROM integrated_reports
), measures AS (
    SELECT complaint_id, is_known_anomaly = 1 AS known,
        CASE WHEN place <= floor(n * 0.6::double) THEN 'training'
             WHEN place <= floor(n * 0.8::double) THEN 'validation' ELSE 'test' END AS period,
        unnest(range(6)) AS feature,
        unnest([impact_rating, occupancy_pct, humidity_pct, hour, resolution_hours, service_sessions]) AS x
    FROM timed
), scores AS (
    SELECT complaint_id, known, period, sum(coalesce(pow((x - mean) / nullif(deviation, 0), 2), 0)) AS score
    FROM measures LEFT JOIN (
        SELECT feature, avg(x) AS mean, stddev_pop(x) AS deviation FROM measures WHERE period = 'training' GROUP BY ALL
    ) USING (feature) GROUP BY ALL
), thresholds AS (
    SELECT step, (0.85 + 0.145 * step / 39) * (len(sorted) - 1) AS spot,
        sorted[floor(spot)::int + 1] + (sorted[ceil(spot)::int + 1] - sorted[floor(spot)::int + 1]) * (spot % 1)
            AS threshold
    FROM (SELECT unnest(range(40)) AS step, list(score ORDER BY score) AS sorted
          FROM scores WHERE period = 'validation')
), counts AS (
    SELECT step, threshold,
        count(*) FILTER (period = 'validation' AND alarm AND known) AS validation_caught,
        count(*) FILTER (period = 'validation' AND alarm)
            + count(*) FILTER (period = 'validation' AND known) AS mentions,
        count(*) FILTER (period = 'test' AND alarm AND known) AS caught,
        count(*) FILTER (period = 'test' AND alarm) AS flagged, count(*) FILTER (period = 'test' AND known) AS truths
    FROM (SELECT *, score >= threshold - 1e-9 AS alarm FROM thresholds LEFT JOIN scores ON period != 'training')
    GROUP BY ALL
)
SELECT step::int AS step, threshold, 2 * validation_caught / greatest(1, mentions) AS validation_f1,
    flagged AS test_flagged, caught / greatest(1, flagged) AS test_precision,
    caught / greatest(1, truths) AS test_recall,
    2 * caught / greatest(1, flagged + truths) AS test_f1,
    row_number() OVER (ORDER BY validation_f1 DESC, step) = 1 AS best
FROM counts
