-- The 100 most expensive priced printings legal in modern or pauper.
SELECT CAST(row_number() OVER (ORDER BY p.average_price DESC, c.uuid) AS INTEGER) AS rank,
       c.uuid, c.name, c.set_code, c.set_name, p.average_price AS price
FROM card_store c JOIN price_store p ON p.uuid = c.uuid
WHERE len(list_filter(map_entries(c.legalities),
          lambda e: lower(e.key) IN ('modern', 'pauper') AND e.value = 'Legal')) > 0
ORDER BY p.average_price DESC, c.uuid
LIMIT 100
