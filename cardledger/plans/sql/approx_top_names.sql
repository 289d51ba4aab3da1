-- Name keys holding at least 0.1% of all requested copies (exact counts).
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
), catalog AS (
  SELECT uuid, name, set_code, set_name, legalities, translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key FROM card_store
)
, per_key AS (SELECT name_key, sum(quantity) AS copies FROM entries GROUP BY name_key)
SELECT name_key, CAST(copies AS DOUBLE) AS copies FROM per_key
WHERE copies * 1000 >= (SELECT sum(quantity) FROM entries)
