-- Every price series entry in long form.
WITH feed AS (
  SELECT * FROM price_feed QUALIFY row_number() OVER (PARTITION BY feed_file, uuid) = 1
), series AS (
  SELECT feed_file, uuid, 'tcgplayer' AS provider, 'retail' AS side, 'normal' AS finish, paper.tcgplayer.retail.normal AS m FROM feed
  UNION ALL SELECT feed_file, uuid, 'tcgplayer', 'retail', 'foil', paper.tcgplayer.retail.foil FROM feed
  UNION ALL SELECT feed_file, uuid, 'tcgplayer', 'buylist', 'normal', paper.tcgplayer.buylist.normal FROM feed
  UNION ALL SELECT feed_file, uuid, 'tcgplayer', 'buylist', 'foil', paper.tcgplayer.buylist.foil FROM feed
  UNION ALL SELECT feed_file, uuid, 'cardkingdom', 'retail', 'normal', paper.cardkingdom.retail.normal FROM feed
  UNION ALL SELECT feed_file, uuid, 'cardkingdom', 'retail', 'foil', paper.cardkingdom.retail.foil FROM feed
  UNION ALL SELECT feed_file, uuid, 'cardkingdom', 'buylist', 'normal', paper.cardkingdom.buylist.normal FROM feed
  UNION ALL SELECT feed_file, uuid, 'cardkingdom', 'buylist', 'foil', paper.cardkingdom.buylist.foil FROM feed
), e AS (SELECT feed_file, uuid, provider, side, finish, unnest(map_entries(m)) AS kv FROM series)
SELECT feed_file, uuid, provider, side, finish, kv.key AS price_key, CASE WHEN regexp_full_match(kv.key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(kv.key, '%Y-%m-%d') AS DATE) END AS price_date, kv.value AS price FROM e
