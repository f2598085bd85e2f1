WITH ods_readings AS (
  SELECT consumption_id, user_id, consumption_amount, consumption_cost, consumption_date, meter_reading_before, meter_reading_after, remark FROM (
    SELECT *, row_number() OVER (PARTITION BY consumption_id ORDER BY change_seq DESC) AS rn
    FROM (SELECT DISTINCT * FROM meter_readings WHERE op IN ('I', 'U') AND TRUE)
  ) WHERE rn = 1
)
SELECT consumption_id, user_id, consumption_amount, consumption_cost, consumption_date, meter_reading_before, meter_reading_after, remark FROM ods_readings ORDER BY consumption_date DESC NULLS FIRST, consumption_id DESC LIMIT 10
