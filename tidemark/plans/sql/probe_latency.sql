WITH probes AS (
    SELECT DISTINCT change_seq, consumption_id, ingest_time, CAST(consumption_date AS DATE) AS probe_date
    FROM meter_readings
    WHERE op = 'I' AND consumption_date IS NOT NULL
), found AS (
    SELECT change_seq, MAX(update_time) AS sink_time
    FROM probes JOIN serving_updates
      ON stat_date = probe_date AND update_time <= ingest_time + INTERVAL 5 SECOND
    GROUP BY change_seq
)
SELECT change_seq, consumption_id, ingest_time, sink_time,
       DATE_DIFF('microsecond', ingest_time, sink_time) / 1000.0 AS latency_ms
FROM probes LEFT JOIN found USING (change_seq)
