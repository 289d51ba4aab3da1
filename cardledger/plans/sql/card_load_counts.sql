-- New, updated and skipped rows of loading the 2026-11-30 catalog feed.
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
), feed_cards AS (SELECT * FROM cards WHERE feed_file = 'feeds/catalog_2026-11-30.jsonl.gz'),
ok AS (SELECT * FROM feed_cards WHERE uuid IS NOT NULL AND name IS NOT NULL),
counts AS (
  SELECT (SELECT count(*) FROM feed_cards) AS total,
         (SELECT count(DISTINCT uuid) FROM ok WHERE uuid NOT IN (SELECT uuid FROM card_store)) AS new,
         (SELECT count(*) FROM ok) AS accepted
)
SELECT total, new, accepted - new AS updated, total - accepted AS skipped,
       CASE WHEN total > 0 THEN 100.0 * accepted / total ELSE 0.0 END AS success_rate
FROM counts
