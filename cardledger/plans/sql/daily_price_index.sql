-- Priced printings, mean and total price per feed and day.
WITH feed AS (
  SELECT * FROM price_feed QUALIFY row_number() OVER (PARTITION BY feed_file, uuid) = 1
), e AS (
  SELECT feed_file, uuid, unnest(map_entries(paper.tcgplayer.retail.normal)) AS kv FROM feed
), dated AS (
  SELECT feed_file, uuid, CASE WHEN regexp_full_match(kv.key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(kv.key, '%Y-%m-%d') AS DATE) END AS d, kv.value AS p FROM e
  WHERE (regexp_full_match(kv.key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(kv.key, '%Y-%m-%d') IS NOT NULL)
)
SELECT feed_file, d AS price_date, count(p) AS priced, avg(p) AS mean_price, sum(p) AS total_price
FROM dated GROUP BY feed_file, d
