-- Priced printings as CSV lines, most expensive first, after a header line.
SELECT CAST(0 AS BIGINT) AS row_pos, 'Card Name,Set Code,Set Name,Price' AS csv_line
UNION ALL
SELECT row_number() OVER (ORDER BY p.average_price DESC, c.uuid) AS row_pos,
       CASE WHEN regexp_matches(coalesce(c.name, ''), '[,"\r\n]') THEN '"' || replace(c.name, '"', '""') || '"' ELSE coalesce(c.name, '') END || ',' || CASE WHEN regexp_matches(coalesce(c.set_code, ''), '[,"\r\n]') THEN '"' || replace(c.set_code, '"', '""') || '"' ELSE coalesce(c.set_code, '') END || ',' || CASE WHEN regexp_matches(coalesce(c.set_name, ''), '[,"\r\n]') THEN '"' || replace(c.set_name, '"', '""') || '"' ELSE coalesce(c.set_name, '') END || ',' ||
       printf('%.2f', coalesce(p.average_price, 0.0)) AS csv_line
FROM card_store c JOIN price_store p ON p.uuid = c.uuid
