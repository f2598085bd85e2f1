SELECT op, count(*)::BIGINT AS ops, avg(latency_ms) AS avg_ms, min(latency_ms) AS min_ms,
       max(latency_ms) AS max_ms, NULL::VARCHAR AS rating
FROM op_timings GROUP BY op
UNION ALL
SELECT 'ALL', count(*)::BIGINT, avg(latency_ms), min(latency_ms), max(latency_ms),
       CASE WHEN avg(latency_ms) < 10 THEN '优秀' WHEN avg(latency_ms) < 50 THEN '良好'
            WHEN avg(latency_ms) < 100 THEN '一般' ELSE '需优化' END
FROM op_timings
