-- Day-over-day change of each printing's merged daily price history.
WITH e AS (
  SELECT feed_file, uuid, unnest(map_entries(paper.tcgplayer.retail.normal)) AS kv FROM price_feed
), dated AS (
  SELECT DISTINCT uuid, CASE WHEN regexp_full_match(kv.key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(kv.key, '%Y-%m-%d') AS DATE) END AS price_date, kv.value AS price, feed_file AS source_feed,
         CAST(regexp_extract(feed_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day
  FROM e WHERE (regexp_full_match(kv.key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(kv.key, '%Y-%m-%d') IS NOT NULL) AND kv.value IS NOT NULL
), history AS (
  SELECT uuid, price_date, price FROM dated
  QUALIFY row_number() OVER (PARTITION BY uuid, price_date ORDER BY day DESC, source_feed DESC) = 1
)
SELECT uuid, price_date, price,
       lag(price_date) OVER w AS previous_date,
       lag(price) OVER w AS previous_price,
       price - lag(price) OVER w AS change
FROM history
WINDOW w AS (PARTITION BY uuid ORDER BY price_date)
