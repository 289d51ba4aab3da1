-- Stored printings that no feed lists, with the listed printing of the same set, number and name.
WITH listed AS (SELECT DISTINCT unnest(cards).uuid AS uuid FROM catalog_sets)
, stored AS (
  SELECT c.*, translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key,
         uuid IN (SELECT uuid FROM listed WHERE uuid IS NOT NULL) AS current
  FROM card_store c
)
, found AS (
  SELECT g.uuid, g.name, g.set_code, min(s.uuid) AS successor
  FROM stored g LEFT JOIN stored s ON s.current AND s.set_code = g.set_code AND s.number = g.number AND s.name_key = g.name_key
  WHERE NOT g.current GROUP BY ALL
)
SELECT f.uuid, f.name, f.set_code, f.successor, p.average_price AS price, q.average_price AS successor_price
FROM found f LEFT JOIN price_store p ON p.uuid = f.uuid LEFT JOIN price_store q ON q.uuid = f.successor
