-- Printings per set code, ordered by code.
SELECT CAST(row_number() OVER (ORDER BY set_code) AS INTEGER) AS row_pos,
       set_code, min(set_name) AS set_name, count(*) AS card_count
FROM card_store GROUP BY set_code
