-- Span, first and last price and extremes of each dated retail normal series.
WITH feed AS (
  SELECT * FROM price_feed QUALIFY row_number() OVER (PARTITION BY feed_file, uuid) = 1
), e AS (
  SELECT feed_file, uuid, unnest(map_entries(paper.tcgplayer.retail.normal)) AS kv FROM feed
), dated AS (
  SELECT feed_file, uuid, CASE WHEN regexp_full_match(kv.key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(kv.key, '%Y-%m-%d') AS DATE) END AS d, kv.value AS p FROM e
  WHERE (regexp_full_match(kv.key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(kv.key, '%Y-%m-%d') IS NOT NULL)
)
SELECT feed_file, uuid, count(*) AS points, min(d) AS first_date, max(d) AS last_date,
       arg_min(p, d) AS first_price, arg_max(p, d) AS last_price, min(p) AS min_price, max(p) AS max_price,
       CASE WHEN arg_min(p, d) <> 0 THEN 100.0 * (arg_max(p, d) - arg_min(p, d)) / arg_min(p, d) END AS change_pct
FROM dated WHERE p IS NOT NULL GROUP BY feed_file, uuid
