WITH bids AS (
  SELECT unnest(b) FROM (
    SELECT bid AS b, row_number() OVER (PARTITION BY bid.auction, bid.bidder ORDER BY event_seq DESC) AS rn
    FROM auction_events WHERE event_type = 2 AND bid.auction IS NOT NULL AND bid.bidder IS NOT NULL
  ) WHERE rn = 1
)
SELECT * FROM bids
