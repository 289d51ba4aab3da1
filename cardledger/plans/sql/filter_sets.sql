-- Printings of sets AAAB and AAAC.
SELECT uuid, name, set_code FROM card_store WHERE set_code IN ('AAAB', 'AAAC')
