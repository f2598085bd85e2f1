WITH latest AS (
  SELECT user_id, item_id, click_cnt,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC) AS rn
  FROM click_feed WHERE user_id IS NOT NULL AND item_id IS NOT NULL
),
clicked AS (SELECT user_id, item_id FROM latest WHERE rn = 1 AND click_cnt > 0),
pairs AS (
  SELECT a.item_id, b.item_id AS partner, count(*) AS users
  FROM clicked a JOIN clicked b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY ALL
)
SELECT item_id, partner, users, position FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, partner) AS position FROM pairs
) WHERE position <= 10
