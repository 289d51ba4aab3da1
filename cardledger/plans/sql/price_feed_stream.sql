-- Stored prices after applying every price feed file in order.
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
), known AS (
  SELECT uuid FROM card_store UNION SELECT uuid FROM cards WHERE uuid IS NOT NULL AND name IS NOT NULL
), means AS (
  SELECT DISTINCT uuid, list_avg(map_values(paper.tcgplayer.retail.normal)) AS average_price,
         CAST(regexp_extract(feed_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS last_updated
  FROM price_feed
), latest AS (
  SELECT * FROM means WHERE average_price IS NOT NULL AND uuid IN (SELECT uuid FROM known)
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY last_updated DESC) = 1
)
SELECT * FROM price_store WHERE uuid NOT IN (SELECT uuid FROM latest)
UNION ALL SELECT uuid, average_price, last_updated FROM latest
