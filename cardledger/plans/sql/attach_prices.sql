-- Every printing with its price, 0 when unpriced.
SELECT c.uuid, c.name, c.set_code, c.set_name,
       coalesce(p.average_price, 0.0) AS price, p.uuid IS NOT NULL AS priced
FROM card_store c LEFT JOIN price_store p ON p.uuid = c.uuid
