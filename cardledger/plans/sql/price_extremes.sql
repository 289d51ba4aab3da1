-- The 5 most expensive priced printings and the 5 cheapest above zero.
WITH priced AS (
  SELECT c.uuid, c.name, c.set_code, p.average_price AS price
  FROM card_store c JOIN price_store p ON p.uuid = c.uuid
), top AS (
  SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY price DESC, uuid) AS INTEGER) AS rank,
         uuid, name, set_code, price
  FROM priced QUALIFY rank <= 5
), bottom AS (
  SELECT 'bottom' AS side, CAST(row_number() OVER (ORDER BY price, uuid) AS INTEGER) AS rank,
         uuid, name, set_code, price
  FROM priced WHERE price > 0 QUALIFY rank <= 5
)
SELECT * FROM top UNION ALL SELECT * FROM bottom
