-- Printings without a stored price.
SELECT uuid, name, set_code FROM card_store c
WHERE NOT EXISTS (SELECT 1 FROM price_store p WHERE p.uuid = c.uuid)
