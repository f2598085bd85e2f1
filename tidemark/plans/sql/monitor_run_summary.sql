WITH rates AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN 0.0
                 ELSE (source_count - lag(source_count) OVER w) / 5.0 END AS tps
  FROM monitor_samples WINDOW w AS (PARTITION BY run_id ORDER BY sample_time)
)
SELECT run_id, count(*)::BIGINT AS samples,
       arg_max_null(source_count, sample_time) AS final_source_count,
       arg_max_null(sink_count, sample_time) AS final_sink_count,
       avg(tps) AS avg_tps, max(tps) AS max_tps
FROM rates GROUP BY run_id
