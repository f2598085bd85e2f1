WITH rows AS (
  SELECT DISTINCT change_seq, consumption_id, consumption_date FROM meter_readings
  WHERE op IN ('I', 'U') AND consumption_date IS NOT NULL
),
marked AS (
  SELECT *, max(consumption_date) OVER (ORDER BY change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 5 SECOND AS watermark,
         time_bucket(INTERVAL 5 SECOND, consumption_date, TIMESTAMP '1970-01-01') + INTERVAL 5 SECOND AS window_end
  FROM rows
)
SELECT change_seq, consumption_id, consumption_date, window_end, watermark FROM marked
WHERE watermark >= window_end - INTERVAL 1 MILLISECOND
