-- Sets that stored cards mention but whose printing is not stored.
WITH keyed AS (SELECT translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key, set_code, printings FROM card_store)
, mentioned AS (SELECT name_key, unnest(list_distinct(printings)) AS set_code FROM keyed WHERE name_key <> '')
SELECT m.name_key, m.set_code, count(*) AS mentions, m.set_code IN (SELECT set_code FROM card_store) AS set_known
FROM mentioned m
WHERE m.set_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM keyed k WHERE k.name_key = m.name_key AND k.set_code = m.set_code)
GROUP BY ALL
