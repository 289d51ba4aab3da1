-- One-row health report of the stored tables.
SELECT (SELECT count(*) FROM card_store) AS total_cards,
       (SELECT count(DISTINCT set_code) FROM card_store) AS total_sets,
       (SELECT count(*) FROM price_store) AS total_prices,
       (SELECT coalesce(min(average_price), 0.0) FROM price_store) AS min_price,
       (SELECT coalesce(max(average_price), 0.0) FROM price_store) AS max_price,
       (SELECT coalesce(avg(average_price), 0.0) FROM price_store) AS avg_price,
       (SELECT count(DISTINCT uuid) FROM price_store) AS unique_cards_with_prices,
       (SELECT count(*) FROM card_store c
         WHERE NOT EXISTS (SELECT 1 FROM price_store p WHERE p.uuid = c.uuid)) AS cards_without_prices
