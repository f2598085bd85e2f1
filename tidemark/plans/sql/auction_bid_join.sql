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
),
joined AS (
  SELECT b.auction, b.bidder, b.price, b.channel, b.url, b.dateTime AS bid_dateTime, b.extra AS bid_extra,
         a.itemName, a.description, a.initialBid, a.reserve, a.dateTime AS auction_dateTime, a.expires,
         a.seller, a.category, a.extra AS auction_extra
  FROM bids b JOIN auctions a ON b.auction = a.id
)
SELECT * FROM joined
