-- Cards that owners lack to build all their decks.
WITH {entries}
, cheapest AS (SELECT c.name_key, min(p.average_price) AS price FROM catalog c JOIN price_store p ON p.uuid = c.uuid GROUP BY c.name_key)
, total AS (
  SELECT u.owner, e.name_key,
         coalesce(sum(e.quantity) FILTER (WHERE u.kind = 'deck'), 0)::BIGINT AS needed,
         coalesce(sum(e.quantity) FILTER (WHERE u.kind = 'collection'), 0)::BIGINT AS owned
  FROM entries e JOIN list_uploads u USING (list_path) WHERE u.owner IS NOT NULL AND e.name_key <> '' GROUP BY ALL
)
SELECT owner, name_key, needed, owned, needed - owned AS missing, price AS unit_price, (needed - owned) * price AS cost
FROM total LEFT JOIN cheapest USING (name_key) WHERE needed > owned
