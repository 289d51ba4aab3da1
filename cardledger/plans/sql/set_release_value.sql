-- Stored value of the catalog's sets by release year (the date from each code's row in the latest feed).
WITH codes AS (
  SELECT code AS set_code,
         CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN year(CAST(TRY_STRPTIME(release_date, '%Y-%m-%d') AS DATE)) END AS release_year
  FROM catalog_sets
  WHERE code IS NOT NULL AND code <> ''
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY feed_file DESC, set_key DESC) = 1
), per_set AS (
  SELECT c.set_code, count(*) AS printings, count(p.average_price) AS priced,
         coalesce(sum(p.average_price), 0.0) AS total_price
  FROM card_store c LEFT JOIN price_store p ON p.uuid = c.uuid
  GROUP BY c.set_code
)
SELECT k.release_year, count(*) AS sets,
       CAST(coalesce(sum(s.printings), 0) AS BIGINT) AS printings,
       CAST(coalesce(sum(s.priced), 0) AS BIGINT) AS priced_printings,
       coalesce(sum(s.total_price), 0.0) AS total_value,
       CASE WHEN coalesce(sum(s.priced), 0) > 0 THEN coalesce(sum(s.total_price), 0.0) / sum(s.priced) END AS average_price
FROM codes k LEFT JOIN per_set s ON s.set_code = k.set_code
GROUP BY k.release_year
