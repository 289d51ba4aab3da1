-- Data problems of each catalog feed file.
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
), per_set AS (
  SELECT feed_file, count(*) AS set_rows, count(*) - count(DISTINCT set_key) AS repeated_set_rows,
         count(*) FILTER (WHERE code IS NULL OR code = '') AS sets_without_code,
         count(*) FILTER (WHERE cards IS NULL OR len(cards) = 0) AS sets_without_cards
  FROM catalog_sets GROUP BY feed_file
), per_card AS (
  SELECT feed_file, count(*) AS card_rows, count(*) FILTER (WHERE uuid IS NULL) AS cards_missing_uuid,
         count(*) FILTER (WHERE uuid IS NOT NULL AND name IS NULL) AS cards_missing_name,
         count(*) FILTER (WHERE legalities IS NULL) AS null_legalities
  FROM cards GROUP BY feed_file
), rep AS (
  SELECT feed_file, count(*) AS repeated_uuids FROM (
    SELECT feed_file, uuid FROM cards WHERE uuid IS NOT NULL GROUP BY feed_file, uuid HAVING count(*) > 1
  ) GROUP BY feed_file
)
SELECT s.feed_file, s.set_rows, s.repeated_set_rows, s.sets_without_code, s.sets_without_cards,
       coalesce(c.card_rows, 0) AS card_rows, coalesce(c.cards_missing_uuid, 0) AS cards_missing_uuid,
       coalesce(c.cards_missing_name, 0) AS cards_missing_name, coalesce(r.repeated_uuids, 0) AS repeated_uuids,
       coalesce(c.null_legalities, 0) AS null_legalities
FROM per_set s LEFT JOIN per_card c USING (feed_file) LEFT JOIN rep r USING (feed_file)
