-- Legal, illegal and unknown cards of every list in every format.
WITH {entries}
, held AS (SELECT DISTINCT list_path, name_key FROM entries WHERE quantity > 0 AND name_key <> '')
, status AS (SELECT name_key, unnest(map_entries(legalities)) AS s FROM catalog)
, formats AS (SELECT DISTINCT lower(s.key) AS format FROM status)
, legal AS (SELECT DISTINCT name_key, lower(s.key) AS format FROM status WHERE s.value = 'Legal')
, checked AS (
  SELECT h.list_path, f.format, h.name_key IN (SELECT name_key FROM catalog) AS known, l.name_key IS NOT NULL AS ok
  FROM held h CROSS JOIN formats f LEFT JOIN legal l ON l.name_key = h.name_key AND l.format = f.format
)
SELECT list_path, format, count(*) AS names, count(*) FILTER (WHERE ok) AS legal_names,
       count(*) FILTER (WHERE known AND NOT ok) AS illegal_names, count(*) FILTER (WHERE NOT known) AS unknown_names, bool_and(ok) AS legal
FROM checked GROUP BY list_path, format
