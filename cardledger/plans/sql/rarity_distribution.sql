-- Printings per rarity, most common first.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, rarity ASC NULLS LAST) AS INTEGER) AS row_pos,
       rarity, CASE WHEN rarity IS NULL OR rarity = '' THEN 'None' ELSE rarity END AS rarity_label,
       count(*) AS card_count
FROM card_store GROUP BY rarity
