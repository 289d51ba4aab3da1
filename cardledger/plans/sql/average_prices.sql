-- Mean of each price feed row's retail normal series.
WITH feed AS (
  SELECT * FROM price_feed QUALIFY row_number() OVER (PARTITION BY feed_file, uuid) = 1
)
SELECT feed_file, uuid, list_avg(map_values(paper.tcgplayer.retail.normal)) AS average_price FROM feed
