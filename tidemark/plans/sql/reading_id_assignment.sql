WITH ods_readings AS (
  SELECT consumption_id, user_id, consumption_amount, consumption_cost, consumption_date, meter_reading_before, meter_reading_after, remark FROM (
    SELECT *, row_number() OVER (PARTITION BY consumption_id ORDER BY change_seq DESC) AS rn
    FROM (SELECT DISTINCT * FROM meter_readings WHERE op IN ('I', 'U') AND ingest_time < TIMESTAMP '2024-01-20 00:00:00')
  ) WHERE rn = 1
)
SELECT change_seq,
       (COALESCE((SELECT max(consumption_id) FROM ods_readings), 0)
        + row_number() OVER (ORDER BY ingest_time, change_seq))::BIGINT AS new_id
FROM (SELECT DISTINCT change_seq, ingest_time FROM meter_readings WHERE op = 'I' AND ingest_time >= TIMESTAMP '2024-01-20 00:00:00')
