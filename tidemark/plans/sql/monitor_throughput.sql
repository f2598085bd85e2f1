SELECT run_id, sample_time, source_count,
       CASE WHEN row_number() OVER w = 1 THEN 0.0
            ELSE (source_count - lag(source_count) OVER w) / 5.0 END AS tps
FROM monitor_samples WINDOW w AS (PARTITION BY run_id ORDER BY sample_time)
