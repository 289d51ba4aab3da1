-- Printings with a stored price.
SELECT c.uuid, c.name, c.set_code, c.set_name, p.average_price AS price, p.last_updated
FROM card_store c JOIN price_store p ON p.uuid = c.uuid
