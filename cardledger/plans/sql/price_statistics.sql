-- Minimum, maximum and mean stored price and distinct priced uuids.
SELECT coalesce(min(average_price), 0.0) AS min_price, coalesce(max(average_price), 0.0) AS max_price,
       coalesce(avg(average_price), 0.0) AS avg_price, count(DISTINCT uuid) AS unique_cards_with_prices
FROM price_store
