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
)
SELECT 'users' AS table_name, 'duplicate_key' AS rule,
       (SELECT count(*) FROM (SELECT user_id FROM ods_users GROUP BY user_id HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'readings', 'duplicate_key',
       (SELECT count(*) FROM (SELECT consumption_id FROM ods_readings GROUP BY consumption_id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'readings', 'null_user', (SELECT count(*) FROM ods_readings WHERE user_id IS NULL)::BIGINT
UNION ALL SELECT 'readings', 'orphan_user', (SELECT count(*) FROM ods_readings r WHERE user_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM ods_users u WHERE u.user_id = r.user_id))::BIGINT
UNION ALL SELECT 'readings', 'null_date', (SELECT count(*) FROM ods_readings WHERE consumption_date IS NULL)::BIGINT
UNION ALL SELECT 'readings', 'null_amount', (SELECT count(*) FROM ods_readings WHERE consumption_amount IS NULL)::BIGINT
