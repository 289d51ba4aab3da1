-- Rows of the top-100 CSV export without filters.
SELECT CAST(row_number() OVER (ORDER BY p.average_price DESC, c.uuid) AS INTEGER) AS row_pos,
       c.name AS card_name, c.set_code, c.set_name, printf('%.2f', coalesce(p.average_price, 0.0)) AS price_text
FROM card_store c JOIN price_store p ON p.uuid = c.uuid
ORDER BY p.average_price DESC, c.uuid
LIMIT 100
