-- Counts of the update load: later catalog and price feeds over the stored tables.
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
), winners AS (
  SELECT * FROM cards
  WHERE feed_file = 'feeds/catalog_2026-12-07.jsonl.gz' AND uuid IS NOT NULL AND name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY set_key DESC, card_pos DESC) = 1
), merged AS (
  SELECT uuid, name, set_code, set_name, collection_name, number, mana_cost, mana_value, type, text, power, toughness, loyalty, colors, color_identity, rarity, artist, flavor_text, converted_mana_cost, layout, frame_version, border_color, is_reprint, printings, types, subtypes, supertypes, keywords, legalities, edhrecRank, edhrecSaltiness FROM card_store WHERE uuid NOT IN (SELECT uuid FROM winners)
  UNION ALL
  SELECT uuid, name, set_code, set_name, collection_name, number, mana_cost, mana_value, type, text, power, toughness, loyalty, colors, color_identity, rarity, artist, flavor_text, converted_mana_cost, layout, frame_version, border_color, is_reprint, printings, types, subtypes, supertypes, keywords, legalities, edhrecRank, edhrecSaltiness FROM winners
),
means AS (
  SELECT DISTINCT uuid, list_avg(map_values(paper.tcgplayer.retail.normal)) AS average_price
  FROM price_feed WHERE feed_file = 'feeds/prices_2026-12-07.jsonl.gz'
), stamped AS (
  SELECT uuid, average_price, DATE '2026-12-10' AS last_updated FROM means
  WHERE average_price IS NOT NULL AND uuid IN (SELECT uuid FROM merged)
),
feed_cards AS (SELECT * FROM cards WHERE feed_file = 'feeds/catalog_2026-12-07.jsonl.gz'),
ok AS (SELECT * FROM feed_cards WHERE uuid IS NOT NULL AND name IS NOT NULL),
counts AS (
  SELECT (SELECT count(*) FROM feed_cards) AS total,
         (SELECT count(DISTINCT uuid) FROM ok WHERE uuid NOT IN (SELECT uuid FROM card_store)) AS new,
         (SELECT count(*) FROM ok) AS accepted
)
SELECT new AS cards_new, accepted - new AS cards_updated, total - accepted AS cards_skipped,
       (SELECT count(*) FROM merged) AS cards_total, (SELECT count(*) FROM stamped) AS prices_loaded,
       (SELECT count(*) FROM stamped) AS prices_total
FROM counts
