WITH ods_users AS (
  SELECT user_id, user_name, usage_type, region_id, region_name, address, phone, create_time, update_time FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY phase DESC, change_seq DESC) AS rn
    FROM (
      SELECT 0 AS phase, NULL::BIGINT AS change_seq, 'I' AS op, user_id, user_name, usage_type, region_id, region_name, address, phone, create_time, update_time FROM power_users
      UNION ALL
      SELECT DISTINCT 1 AS phase, change_seq, op, user_id, user_name, usage_type, region_id, region_name, address, phone, create_time, update_time FROM user_changes WHERE op IN ('I', 'U')
    )
  ) WHERE rn = 1
)
SELECT user_id, user_name, usage_type, region_id, region_name, address, phone, create_time, update_time FROM ods_users
