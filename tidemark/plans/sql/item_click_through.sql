WITH rec_feed_latest AS (
  SELECT user_id, item_id, rec_score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC) AS rn
    FROM rec_feed WHERE user_id IS NOT NULL AND item_id IS NOT NULL
  ) WHERE rn = 1
),
impression_feed_latest AS (
  SELECT user_id, item_id, imp_cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC) AS rn
    FROM impression_feed WHERE user_id IS NOT NULL AND item_id IS NOT NULL
  ) WHERE rn = 1
),
click_feed_latest AS (
  SELECT user_id, item_id, click_cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC) AS rn
    FROM click_feed WHERE user_id IS NOT NULL AND item_id IS NOT NULL
  ) WHERE rn = 1
),
keys AS (
  SELECT user_id, item_id FROM rec_feed_latest UNION SELECT user_id, item_id FROM impression_feed_latest
  UNION SELECT user_id, item_id FROM click_feed_latest
),
wide AS (
  SELECT k.user_id, k.item_id, r.rec_score, i.imp_cnt, c.click_cnt
  FROM keys k
  LEFT JOIN rec_feed_latest r ON r.user_id = k.user_id AND r.item_id = k.item_id
  LEFT JOIN impression_feed_latest i ON i.user_id = k.user_id AND i.item_id = k.item_id
  LEFT JOIN click_feed_latest c ON c.user_id = k.user_id AND c.item_id = k.item_id
)
SELECT item_id, count(*)::BIGINT AS users, sum(imp_cnt)::BIGINT AS impressions, sum(click_cnt)::BIGINT AS clicks,
       CASE WHEN sum(imp_cnt) FILTER (WHERE imp_cnt IS NOT NULL AND click_cnt IS NOT NULL) > 0
            THEN sum(click_cnt) FILTER (WHERE imp_cnt IS NOT NULL AND click_cnt IS NOT NULL)
                 / sum(imp_cnt) FILTER (WHERE imp_cnt IS NOT NULL AND click_cnt IS NOT NULL) END AS ctr,
       avg(rec_score) AS avg_rec_score
FROM wide GROUP BY item_id
