"""Reference SQL for the portrait and drug statistics jobs."""

CROPS_CTE = r"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, length(body) DESC, body) AS rn
                 FROM payload WHERE source = 'member') WHERE rn = 1),
tags AS (
  SELECT url, nullif(trim(regexp_extract(body, '(?s)<h1\b[^>]*>(.*?)</h1>', 1)), '') AS name,
    regexp_extract_all(body, '<img\b[^>]*\bclass="(?:[^"]*\s)?crop(?:\s[^"]*)?"[^>]*>') AS t
  FROM latest),
raw AS (
  SELECT url, name, len(t) AS n_crops, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS ordinal, unnest(t) AS tag
  FROM tags),
crops AS (
  SELECT url, name, ordinal, n_crops,
    CASE WHEN starts_with(regexp_extract(tag, '\bsrc="([^"]*)"', 1), '//')
         THEN 'https:' || regexp_extract(tag, '\bsrc="([^"]*)"', 1) ELSE regexp_extract(tag, '\bsrc="([^"]*)"', 1) END AS src,
    CASE WHEN regexp_extract(tag, '\bdata-created="([^"]*)"', 1) = ''
           OR substr(regexp_extract(tag, '\bdata-created="([^"]*)"', 1), 6, 2) = '00' THEN NULL
         ELSE try_strptime(regexp_extract(tag, '\bdata-created="([^"]*)"', 1), '%Y:%m:%d %H:%M:%S') END AS created
  FROM raw),
screened AS (
  SELECT *, n_crops >= 4 AND coalesce(year(created) >= 2020, false) AS accepted FROM crops),
named AS (
  SELECT *, name || ' ' || CAST(year(created) AS VARCHAR) || CASE WHEN ordinal > 0 THEN ' crop ' || ordinal ELSE '' END
    || '.jpg' AS filename, name || '.jpg' AS old_name
  FROM screened WHERE accepted),
files AS (SELECT DISTINCT page_title FROM wiki_page WHERE page_namespace = 6),
stops AS (
  SELECT n.url, min(CASE WHEN f.page_title IS NOT NULL THEN n.ordinal END) AS stop
  FROM named n LEFT JOIN files f ON f.page_title = replace(n.filename, ' ', '_') GROUP BY n.url),
kept AS (SELECT n.* FROM named n JOIN stops s ON s.url = n.url WHERE s.stop IS NULL OR n.ordinal < s.stop),
old_years AS (
  SELECT p.page_title, min(regexp_extract(t.text, '\|date=\s*(\d{4})', 1)) AS y
  FROM wiki_page p JOIN page_text t ON t.page_id = p.page_id
  WHERE p.page_namespace = 6 AND regexp_extract(t.text, '\|date=\s*(\d{4})', 1) <> '' GROUP BY p.page_title)
"""

PORTRAIT_CROPS_SQL = CROPS_CTE + "SELECT url, name, ordinal, src, CAST(created AS TIMESTAMP) AS created, accepted FROM screened"

SIBLING_LISTS_SQL = CROPS_CTE + r"""
SELECT a.url, a.ordinal,
  coalesce((SELECT list(b.src ORDER BY b.ordinal) FROM crops b WHERE b.url = a.url AND b.ordinal <> a.ordinal),
           []::VARCHAR[]) AS others
FROM crops a
"""

PORTRAIT_FILENAMES_SQL = CROPS_CTE + "SELECT url, ordinal, filename, old_name FROM named"

TAKE_UNTIL_SQL = CROPS_CTE + "SELECT url, ordinal, filename FROM kept"

EXCLUDE_SAME_YEAR_SQL = CROPS_CTE + r"""
SELECT k.url, k.ordinal, k.filename FROM kept k LEFT JOIN old_years o ON o.page_title = replace(k.old_name, ' ', '_')
WHERE o.y IS NULL OR CAST(o.y AS INTEGER) <> year(k.created)
"""

DRUG_CTE = r"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, length(body) DESC, body) AS rn
                 FROM payload WHERE source = 'drug') WHERE rn = 1),
pages AS (
  SELECT url, nullif(trim(regexp_extract(body, '(?s)<h1\b[^>]*>(.*?)</h1>', 1)), '') AS name,
    nullif(regexp_extract(body, '(?s)var costs = (\[.*?\]);', 1), '') AS costs,
    nullif(regexp_extract(body, '(?s)var prescriptions = (\[.*?\]);', 1), '') AS prescriptions
  FROM latest),
cost_rows AS (
  SELECT url, name, unnest(CAST(CASE WHEN json_valid(costs) THEN costs END AS VARCHAR[][])) AS r FROM pages),
presc_rows AS (
  SELECT url, name, unnest(CAST(CASE WHEN json_valid(prescriptions) THEN prescriptions END AS VARCHAR[][])) AS r
  FROM pages),
series AS (
  SELECT url, name, 'total' AS metric, TRY_CAST(r[1] AS INTEGER) AS year, TRY_CAST(r[2] AS DOUBLE) AS value FROM cost_rows
  UNION ALL
  SELECT url, name, 'out_of_pocket', TRY_CAST(r[1] AS INTEGER), TRY_CAST(r[3] AS DOUBLE) FROM cost_rows
  UNION ALL
  SELECT url, name, 'prescriptions', TRY_CAST(r[1] AS INTEGER), TRY_CAST(r[2] AS DOUBLE) FROM presc_rows),
clean AS (SELECT * FROM series WHERE year IS NOT NULL AND value IS NOT NULL)
"""

EMBEDDED_SERIES_SQL = DRUG_CTE + "SELECT url, name, metric, year, value FROM clean"

SERIES_SUMMARY_SQL = DRUG_CTE + r"""
, agg AS (
  SELECT url, name, count(DISTINCT CASE WHEN metric = 'total' THEN year END) AS n_costs,
    count(DISTINCT CASE WHEN metric = 'prescriptions' THEN year END) AS n_prescriptions,
    min(CASE WHEN metric = 'total' THEN year END) AS first_year, max(CASE WHEN metric = 'total' THEN year END) AS last_year
  FROM clean GROUP BY url, name)
SELECT url, name, n_costs, n_prescriptions, first_year, last_year,
  CASE WHEN length(name) <= 25 THEN name || ' (' || first_year || '-' || last_year || ')' ELSE name END AS title
FROM agg WHERE n_costs >= 2 AND n_prescriptions >= 2
"""

EXTRACT_PAGE_FIELDS_SQL = r"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, length(body) DESC, body) AS rn
                 FROM payload WHERE source = 'drug') WHERE rn = 1)
SELECT url, nullif(trim(regexp_extract(body, '(?s)<h1\b[^>]*>(.*?)</h1>', 1)), '') AS name,
  nullif(trim(regexp_extract(body, '<meta\b[^>]*\bname="keywords"[^>]*\bcontent="([^"]*)"', 1)), '') AS keywords,
  nullif(trim(regexp_replace(regexp_extract(body, '(?s)<span\b[^>]*\bclass="updated"[^>]*>(.*?)</span>', 1),
                             '^\s*Updated ', '')), '') AS updated
FROM latest
"""
