SELECT change_seq, consumption_id, op, reason FROM (
  SELECT change_seq, consumption_id, op,
         CASE WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'unknown_op'
              WHEN op IN ('I', 'U') AND consumption_date IS NULL THEN 'null_date'
              WHEN op IN ('I', 'U') AND consumption_amount IS NULL THEN 'null_amount'
              WHEN op IN ('I', 'U') AND consumption_amount < 0 THEN 'negative_amount'
              WHEN op IN ('I', 'U') AND user_id IS NULL THEN 'null_user'
         END AS reason
  FROM (SELECT DISTINCT * FROM meter_readings)
) WHERE reason IS NOT NULL
