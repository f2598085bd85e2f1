WITH ods_users AS (
  SELECT user_id, user_name, usage_type, region_id, region_name, address, phone, create_time, update_time FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY phase DESC, change_seq DESC) AS rn
    FROM (
      SELECT 0 AS phase, NULL::BIGINT AS change_seq, 'I' AS op, user_id, user_name, usage_type, region_id, region_name, address, phone, create_time, update_time FROM power_users
      UNION ALL
      SELECT DISTINCT 1 AS phase, change_seq, op, user_id, user_name, usage_type, region_id, region_name, address, phone, create_time, update_time FROM user_changes WHERE op IN ('I', 'U')
    )
  ) WHERE rn = 1
),
ods_readings AS (
  SELECT consumption_id, user_id, consumption_amount, consumption_cost, consumption_date, meter_reading_before, meter_reading_after, remark FROM (
    SELECT *, row_number() OVER (PARTITION BY consumption_id ORDER BY change_seq DESC) AS rn
    FROM (SELECT DISTINCT * FROM meter_readings WHERE op IN ('I', 'U') AND TRUE)
  ) WHERE rn = 1
),
detail AS (
  SELECT r.consumption_id, r.user_id, COALESCE(u.user_name, '未知用户') AS user_name,
         r.consumption_amount, r.consumption_cost, r.consumption_date,
         COALESCE(u.region_id, 0) AS region_id, COALESCE(u.region_name, '未知地区') AS region_name,
         COALESCE(u.usage_type, '未知') AS usage_type, TIMESTAMP '2024-02-10 00:00:00' AS etl_time
  FROM ods_readings r LEFT JOIN ods_users u ON r.user_id = u.user_id
)
SELECT consumption_id, user_id, user_name, consumption_amount, consumption_cost, consumption_date, region_id, region_name, usage_type, etl_time FROM detail
