-- Printings legal in modern or pauper.
SELECT uuid, name, set_code FROM card_store
WHERE len(list_filter(map_entries(legalities),
          lambda e: lower(e.key) IN ('modern', 'pauper') AND e.value = 'Legal')) > 0
