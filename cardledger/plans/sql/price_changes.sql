-- Old and new mean price per printing across the two price feeds.
WITH means AS (
  SELECT DISTINCT feed_file, uuid, list_avg(map_values(paper.tcgplayer.retail.normal)) AS p FROM price_feed
), o AS (SELECT uuid, p FROM means WHERE feed_file = 'feeds/prices_2026-11-30.jsonl.gz' AND p IS NOT NULL),
n AS (SELECT uuid, p FROM means WHERE feed_file = 'feeds/prices_2026-12-07.jsonl.gz' AND p IS NOT NULL)
SELECT coalesce(n.uuid, o.uuid) AS uuid, o.p AS old_price, n.p AS new_price, n.p - o.p AS difference,
       CASE WHEN o.uuid IS NULL THEN 'added' WHEN n.uuid IS NULL THEN 'removed'
            WHEN o.p = n.p THEN 'unchanged' ELSE 'changed' END AS status
FROM o FULL OUTER JOIN n ON o.uuid = n.uuid
