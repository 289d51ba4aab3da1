-- Stored printings, distinct set codes and stored prices.
SELECT (SELECT count(*) FROM card_store) AS total_cards,
       (SELECT count(DISTINCT set_code) FROM card_store) AS total_sets,
       (SELECT count(*) FROM price_store) AS total_prices
