-- The 100 most expensive priced printings.
SELECT CAST(row_number() OVER (ORDER BY p.average_price DESC, c.uuid) AS INTEGER) AS rank,
       c.uuid, c.name, c.set_code, c.set_name, p.average_price AS price
FROM card_store c JOIN price_store p ON p.uuid = c.uuid
ORDER BY p.average_price DESC, c.uuid
LIMIT 100
