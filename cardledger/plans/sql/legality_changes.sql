-- Names that the later feed makes legal in a format, or no longer legal.
WITH {entries}
, flat AS (
  SELECT set_key, unnest(cards) AS card, generate_subscripts(cards, 1) AS place
  FROM catalog_sets WHERE feed_file = 'feeds/catalog_2026-12-07.jsonl.gz'
)
, incoming AS (
  SELECT card.uuid AS uuid, card.name AS name, card.legalities AS legalities FROM flat WHERE card.uuid IS NOT NULL AND card.name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY card.uuid ORDER BY set_key DESC, place DESC) = 1
)
, later AS (
  SELECT translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key, legalities FROM (
    SELECT name, legalities FROM incoming UNION ALL
    SELECT name, legalities FROM card_store WHERE uuid NOT IN (SELECT uuid FROM incoming))
)
, was AS (SELECT DISTINCT name_key, lower(s.key) AS format FROM (SELECT name_key, unnest(map_entries(legalities)) AS s FROM catalog) WHERE s.value = 'Legal')
, now AS (SELECT DISTINCT name_key, lower(s.key) AS format FROM (SELECT name_key, unnest(map_entries(legalities)) AS s FROM later) WHERE s.value = 'Legal')
, changed AS (
  SELECT name_key, format, true AS legal_after FROM (SELECT * FROM now EXCEPT SELECT * FROM was)
  UNION ALL SELECT name_key, format, false FROM (SELECT * FROM was EXCEPT SELECT * FROM now)
)
SELECT c.name_key, c.format, c.legal_after, count(DISTINCT e.list_path) AS lists
FROM changed c LEFT JOIN entries e ON e.name_key = c.name_key AND e.quantity > 0
WHERE c.name_key <> '' AND c.name_key IN (SELECT name_key FROM catalog) AND c.name_key IN (SELECT name_key FROM later)
GROUP BY ALL
