-- What each list costs at each shop, and what the shop would pay.
WITH {entries}
, feed AS (
  SELECT * FROM price_feed WHERE feed_file = 'feeds/prices_2026-12-07.jsonl.gz'
  QUALIFY row_number() OVER (PARTITION BY feed_file, uuid) = 1
)
, mean AS (
  SELECT uuid, 'tcgplayer' AS shop, list_avg(map_values(paper.tcgplayer.retail.normal)) AS retail,
         list_avg(map_values(paper.tcgplayer.buylist.normal)) AS buylist FROM feed
  UNION ALL
  SELECT uuid, 'cardkingdom', list_avg(map_values(paper.cardkingdom.retail.normal)),
         list_avg(map_values(paper.cardkingdom.buylist.normal)) FROM feed
)
, price AS (SELECT c.name_key, m.shop, min(m.retail) AS retail, min(m.buylist) AS buylist FROM catalog c JOIN mean m USING (uuid) GROUP BY ALL)
SELECT e.list_path, s.shop, coalesce(sum(e.quantity) FILTER (WHERE p.retail IS NOT NULL), 0)::BIGINT AS retail_copies,
       coalesce(sum(e.quantity * p.retail), 0.0) AS retail_cost,
       coalesce(sum(e.quantity) FILTER (WHERE p.buylist IS NOT NULL), 0)::BIGINT AS buylist_copies,
       coalesce(sum(e.quantity * p.buylist), 0.0) AS buylist_offer
FROM entries e CROSS JOIN (VALUES ('tcgplayer'), ('cardkingdom')) s(shop)
LEFT JOIN price p ON p.name_key = e.name_key AND p.shop = s.shop
GROUP BY e.list_path, s.shop
