WITH auctions AS (
  SELECT unnest(a) FROM (
    SELECT auction AS a, row_number() OVER (PARTITION BY auction.id ORDER BY event_seq DESC) AS rn
    FROM auction_events WHERE event_type = 1 AND auction.id IS NOT NULL
  ) WHERE rn = 1
),
bids AS (
  SELECT unnest(b) FROM (
    SELECT bid AS b, row_number() OVER (PARTITION BY bid.auction, bid.bidder ORDER BY event_seq DESC) AS rn
    FROM auction_events WHERE event_type = 2 AND bid.auction IS NOT NULL AND bid.bidder IS NOT NULL
  ) WHERE rn = 1
)
SELECT auction, bidder, price, dateTime FROM bids b
WHERE NOT EXISTS (SELECT 1 FROM auctions a WHERE a.id = b.auction)
