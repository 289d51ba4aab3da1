-- Value of every list per day of the merged daily price history: copies times matching printings,
-- each worth its printing's price that day.
WITH stripped AS (
  SELECT list_path, line_no,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS l
  FROM deck_lines
), kept AS (
  SELECT list_path, line_no,
         regexp_replace(regexp_replace(l, '^SB:', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS kept
  FROM stripped
  WHERE NOT (l = '' OR starts_with(l, '//') OR l IN ('[DECK]', '[/DECK]')
             OR starts_with(l, '[URL=') OR starts_with(l, '[/URL]') OR lower(l) = 'sideboard')
), ruled AS (
  SELECT list_path, line_no, kept,
         CASE WHEN regexp_matches(kept, '(?s)^[0-9]+x\t') THEN 'tab'
              WHEN regexp_matches(kept, '(?s)^[0-9]+[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') THEN 'quantity'
              ELSE 'name' END AS rule
  FROM kept WHERE kept <> ''
), parsed AS (
  SELECT list_path, line_no, rule,
         CASE rule
           WHEN 'tab' THEN regexp_replace(regexp_extract(kept, '(?s)^[0-9]+x\t(.*)$', 1), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
           WHEN 'quantity' THEN regexp_replace(
               regexp_replace(regexp_extract(kept, '(?s)^[0-9]+[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(.*)$', 1), '^\[[^\]]*\]', ''),
               '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
           ELSE kept END AS name,
         CASE WHEN rule = 'name' THEN 1 ELSE TRY_CAST(regexp_extract(kept, '^([0-9]+)', 1) AS INTEGER) END AS quantity
  FROM ruled
), entries AS (
  SELECT list_path, line_no, name, quantity, translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key
  FROM parsed WHERE quantity IS NOT NULL
), series AS (
  SELECT feed_file, uuid, unnest(map_entries(paper.tcgplayer.retail.normal)) AS kv FROM price_feed
), dated AS (
  SELECT DISTINCT uuid, CASE WHEN regexp_full_match(kv.key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(kv.key, '%Y-%m-%d') AS DATE) END AS price_date, kv.value AS price, feed_file AS source_feed,
         CAST(regexp_extract(feed_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day
  FROM series WHERE (regexp_full_match(kv.key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(kv.key, '%Y-%m-%d') IS NOT NULL) AND kv.value IS NOT NULL
), history AS (
  SELECT uuid, price_date, price FROM dated
  QUALIFY row_number() OVER (PARTITION BY uuid, price_date ORDER BY day DESC, source_feed DESC) = 1
), catalog AS (
  SELECT uuid, translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key FROM card_store
)
SELECT e.list_path, h.price_date,
       sum(e.quantity * h.price) AS list_value,
       CAST(sum(e.quantity) AS BIGINT) AS priced_rows
FROM entries e JOIN catalog c ON c.name_key = e.name_key JOIN history h ON h.uuid = c.uuid
WHERE e.quantity > 0
GROUP BY e.list_path, h.price_date
