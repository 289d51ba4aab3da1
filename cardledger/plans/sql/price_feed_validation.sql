-- Data problems of each price feed file.
WITH flat AS (
  SELECT s.feed_file, s.set_key, coalesce(s.code, '') AS set_code, coalesce(s.name, '') AS set_name,
         unnest(s.cards) AS c, CAST(generate_subscripts(s.cards, 1) - 1 AS INTEGER) AS card_pos
  FROM catalog_sets s
), cards AS (
  SELECT feed_file, set_key, card_pos,
         c.uuid AS uuid, c.name AS name, set_code, set_name, CAST(NULL AS VARCHAR) AS collection_name,
         c.number AS number, c.manaCost AS mana_cost, c.manaValue AS mana_value, c.type AS type, c.text AS text,
         c.power AS power, c.toughness AS toughness, c.loyalty AS loyalty, c.colors AS colors,
         c.colorIdentity AS color_identity, c.rarity AS rarity, c.artist AS artist, c.flavorText AS flavor_text,
         c.convertedManaCost AS converted_mana_cost, c.layout AS layout, c.frameVersion AS frame_version,
         c.borderColor AS border_color, CAST(CASE WHEN c.isReprint THEN 1 ELSE 0 END AS INTEGER) AS is_reprint,
         c.printings AS printings, c.types AS types, c.subtypes AS subtypes, c.supertypes AS supertypes,
         c.keywords AS keywords, c.legalities AS legalities, c.edhrecRank AS edhrecRank,
         c.edhrecSaltiness AS edhrecSaltiness
  FROM flat
), feed AS (
  SELECT * FROM price_feed QUALIFY row_number() OVER (PARTITION BY feed_file, uuid) = 1
),
known AS (SELECT uuid FROM card_store UNION SELECT uuid FROM cards WHERE uuid IS NOT NULL),
raw AS (SELECT feed_file, count(*) AS feed_rows FROM price_feed GROUP BY feed_file),
pts AS (
  SELECT feed_file, uuid, unnest(map_entries(paper.tcgplayer.retail.normal)) AS kv,
         CAST(regexp_extract(feed_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day
  FROM feed
), pt AS (
  SELECT feed_file, count(*) AS points, count(*) FILTER (WHERE kv.value IS NULL) AS null_points,
         count(*) FILTER (WHERE NOT (regexp_full_match(kv.key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(kv.key, '%Y-%m-%d') IS NOT NULL)) AS bad_keys,
         count(*) FILTER (WHERE (regexp_full_match(kv.key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(kv.key, '%Y-%m-%d') IS NOT NULL) AND CASE WHEN regexp_full_match(kv.key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(kv.key, '%Y-%m-%d') AS DATE) END > day) AS late_points
  FROM pts GROUP BY feed_file
), rows AS (
  SELECT feed_file, count(*) AS uuids,
         count(*) FILTER (WHERE uuid NOT IN (SELECT uuid FROM known)) AS unknown_uuids,
         count(*) FILTER (WHERE paper.tcgplayer.retail.normal IS NULL) AS no_retail_series
  FROM feed GROUP BY feed_file
)
SELECT r.feed_file, r.feed_rows, r.feed_rows - d.uuids AS repeated_rows, d.uuids, d.unknown_uuids, d.no_retail_series,
       coalesce(p.points, 0) AS points, coalesce(p.null_points, 0) AS null_points,
       coalesce(p.bad_keys, 0) AS bad_keys, coalesce(p.late_points, 0) AS late_points
FROM raw r JOIN rows d USING (feed_file) LEFT JOIN pt p USING (feed_file)
