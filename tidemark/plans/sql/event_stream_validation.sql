SELECT event_seq, event_type, reason FROM (
  SELECT event_seq, event_type,
         CASE WHEN event_type IS NULL OR event_type NOT IN (0, 1, 2) THEN 'unknown_tag'
              WHEN (event_type = 0 AND person IS NULL) OR (event_type = 1 AND auction IS NULL)
                   OR (event_type = 2 AND bid IS NULL) THEN 'missing_payload'
              WHEN (event_type = 0 AND person.id IS NULL) OR (event_type = 1 AND auction.id IS NULL)
                   OR (event_type = 2 AND (bid.auction IS NULL OR bid.bidder IS NULL)) THEN 'null_key'
         END AS reason
  FROM auction_events
) WHERE reason IS NOT NULL
