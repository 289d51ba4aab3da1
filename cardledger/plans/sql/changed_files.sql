-- Manifest audit: expected and actual SHA-256 and status per listed file.
SELECT m.path,
       nullif(regexp_extract(m.checksum_text, '^[\t\n\x0b\x0c\r ]*([^\t\n\x0b\x0c\r ]+)', 1), '') AS expected,
       sha256(f.content) AS actual,
       CASE WHEN f.path IS NULL THEN 'missing'
            WHEN nullif(regexp_extract(m.checksum_text, '^[\t\n\x0b\x0c\r ]*([^\t\n\x0b\x0c\r ]+)', 1), '') IS NOT DISTINCT FROM sha256(f.content) THEN 'current'
            ELSE 'changed' END AS status
FROM file_checksums m LEFT JOIN deck_files f ON f.path = m.path
