-- Per set: printings, priced printings, total, mean and highest price.
SELECT c.set_code, count(*) AS printings, count(p.average_price) AS priced,
       coalesce(sum(p.average_price), 0.0) AS total_price,
       CASE WHEN count(p.average_price) > 0 THEN coalesce(sum(p.average_price), 0.0) / count(p.average_price) END AS mean_price,
       max(p.average_price) AS max_price
FROM card_store c LEFT JOIN price_store p ON p.uuid = c.uuid
GROUP BY c.set_code
