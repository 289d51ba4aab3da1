-- Spare copies handed to owners who miss them, both in order of their owners.
WITH {entries}
, total AS (
  SELECT u.owner, e.name_key, sum(CASE u.kind WHEN 'deck' THEN e.quantity WHEN 'collection' THEN -e.quantity ELSE 0 END)::BIGINT AS missing
  FROM entries e JOIN list_uploads u USING (list_path) WHERE u.owner IS NOT NULL AND e.name_key <> '' GROUP BY ALL
)
, line AS (
  SELECT *, missing < 0 AS gives, sum(abs(missing)) OVER (PARTITION BY name_key, missing < 0 ORDER BY owner)::BIGINT AS upto FROM total WHERE missing <> 0
)
SELECT g.name_key, g.owner AS giver, t.owner AS taker, least(g.upto, t.upto) - greatest(g.upto + g.missing, t.upto - t.missing) AS copies
FROM line g JOIN line t ON g.name_key = t.name_key AND g.gives AND NOT t.gives
WHERE least(g.upto, t.upto) > greatest(g.upto + g.missing, t.upto - t.missing)
