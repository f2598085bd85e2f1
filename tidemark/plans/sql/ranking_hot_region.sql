WITH readings AS (
    SELECT DISTINCT * FROM settlement_readings WHERE consumption_date IS NOT NULL
), totals AS (
    SELECT COALESCE(region_id, 0) AS region_id, CAST(consumption_date AS DATE) AS stat_date, user_id,
           SUM(consumption_amount) AS total_consumption, SUM(consumption_cost) AS total_cost
    FROM readings
    GROUP BY ALL
)
SELECT *, ROW_NUMBER() OVER (
    PARTITION BY region_id, stat_date
    ORDER BY total_consumption DESC NULLS LAST, user_id ASC NULLS LAST
) AS ranking
FROM totals
