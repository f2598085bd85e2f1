WITH auctions AS (
  SELECT unnest(a) FROM (
    SELECT auction AS a, row_number() OVER (PARTITION BY auction.id ORDER BY event_seq DESC) AS rn
    FROM auction_events WHERE event_type = 1 AND auction.id IS NOT NULL
  ) WHERE rn = 1
)
SELECT * FROM auctions
