-- Share of each week's new lists that hold a card, and its change from the calendar week before.
WITH {entries}
, held AS (
  SELECT DISTINCT e.list_path, e.name_key, date_trunc('week', u.uploaded_at)::DATE AS week
  FROM entries e JOIN list_uploads u USING (list_path) WHERE e.quantity > 0 AND e.name_key <> ''
)
, weeks AS (SELECT week, count(DISTINCT list_path) AS n FROM held GROUP BY week)
, per_card AS (SELECT week, name_key, count(*) AS n FROM held GROUP BY week, name_key)
, wanted AS (SELECT week, name_key FROM per_card UNION SELECT (week + INTERVAL 7 DAY)::DATE, name_key FROM per_card)
SELECT w.week AS week_start, w.name_key, coalesce(c.n, 0) AS lists, coalesce(c.n, 0) / weeks.n AS share,
       coalesce(c.n, 0) / weeks.n - coalesce(p.n, 0) / earlier.n AS share_change
FROM wanted w JOIN weeks ON weeks.week = w.week
LEFT JOIN weeks earlier ON earlier.week = w.week - INTERVAL 7 DAY
LEFT JOIN per_card c ON c.week = w.week AND c.name_key = w.name_key
LEFT JOIN per_card p ON p.week = w.week - INTERVAL 7 DAY AND p.name_key = w.name_key
