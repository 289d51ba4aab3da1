-- Priced printings legal in modern or pauper that cost less than 1.0.
SELECT c.uuid, c.name, c.set_code, c.set_name, p.average_price AS price
FROM card_store c JOIN price_store p ON p.uuid = c.uuid
WHERE p.average_price < 1.0
  AND len(list_filter(map_entries(c.legalities),
          lambda e: lower(e.key) IN ('modern', 'pauper') AND e.value = 'Legal')) > 0
