WITH activity AS (
  SELECT event_seq, event_type,
         CASE event_type WHEN 0 THEN person.id WHEN 1 THEN auction.seller ELSE bid.bidder END AS participant,
         CASE event_type WHEN 0 THEN person.dateTime WHEN 1 THEN auction.dateTime ELSE bid.dateTime END AS event_time,
         CASE event_type WHEN 2 THEN bid.price END AS price
  FROM auction_events WHERE event_type IN (0, 1, 2)
),
started AS (
  SELECT *, lag(event_time) OVER (PARTITION BY participant ORDER BY event_time, event_seq) AS previous
  FROM activity WHERE participant IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (previous IS NULL OR event_time - previous > INTERVAL 1 HOUR)
            OVER (PARTITION BY participant ORDER BY event_time, event_seq) AS session
  FROM started
)
SELECT participant, min(event_time) AS session_start, max(event_time) AS session_end, count(*) FILTER (event_type = 1) AS auctions,
       count(*) FILTER (event_type = 2) AS bids, max(price) AS top_bid
FROM numbered GROUP BY participant, session
