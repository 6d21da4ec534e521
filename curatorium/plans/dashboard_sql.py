"""Reference SQL for the dashboard reports, for checking the Spark jobs in DuckDB.

Each constant is a complete query over the tables registered as views under their own names.
"""

SCOPE_CTES = r"""
WITH RECURSIVE req AS (
  SELECT project, category,
    CASE WHEN recursion IS NULL OR trim(lower(recursion)) = '' THEN 0
         WHEN trim(lower(recursion)) = 'recursive' THEN 2
         WHEN regexp_matches(trim(lower(recursion)), '^recursive\s+\d+$')
           THEN least(CAST(regexp_extract(trim(lower(recursion)), '^recursive\s+(\d+)$', 1) AS BIGINT), 6)
         ELSE 0 END AS max_depth
  FROM projects),
edges AS (
  SELECT cl.cl_to AS parent, p.page_title AS child
  FROM categorylinks cl JOIN wiki_page p ON p.page_id = cl.cl_from AND p.page_namespace = 14),
walk(project, category, depth, max_depth) AS (
  SELECT project, category, 0, max_depth FROM req
  UNION ALL
  SELECT w.project, e.child, w.depth + 1, w.max_depth
  FROM walk w JOIN edges e ON e.parent = w.category WHERE w.depth < w.max_depth),
scope AS (SELECT project, category, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY project, category),
members AS (
  SELECT s.project, p.page_id, p.page_namespace, p.page_title, count(DISTINCT cl.cl_to) AS n_scope
  FROM categorylinks cl JOIN scope s ON s.category = cl.cl_to JOIN wiki_page p ON p.page_id = cl.cl_from
  GROUP BY s.project, p.page_id, p.page_namespace, p.page_title),
files AS (SELECT * FROM members WHERE page_namespace = 6),
human_counts AS (
  SELECT f.project, r.rev_user_text AS "user", count(DISTINCT r.rev_id) AS edits
  FROM revision r JOIN files f ON f.page_id = r.rev_page
  WHERE r.rev_user_text IS NOT NULL AND NOT contains(r.rev_user_text, 'bot') AND NOT contains(r.rev_user_text, 'Bot')
  GROUP BY f.project, r.rev_user_text),
single_use AS (
  SELECT m.project, m.page_title, regexp_replace(min(u.gil_wiki), 'wiki$', '') || ':' || min(u.gil_page_title) AS link
  FROM members m
  JOIN (SELECT DISTINCT gil_to, gil_wiki, gil_page_title FROM globalimagelinks
        WHERE gil_page_namespace = '' AND suffix(gil_wiki, 'wiki') AND gil_wiki <> 'wikidata') u ON u.gil_to = m.page_title
  WHERE m.page_title IN (SELECT img_name FROM image)
  GROUP BY m.project, m.page_title
  HAVING count(*) = 1)
"""

EXPAND_PROJECT_SCOPE_SQL = SCOPE_CTES + "SELECT project, category, depth FROM scope"

SCOPE_MEMBERS_SQL = SCOPE_CTES + "SELECT project, page_id, page_namespace, page_title, n_scope FROM members"

POPULAR_CATEGORIES_SQL = SCOPE_CTES + r"""
, totals AS (
  SELECT m.project, cl.cl_to AS category, count(DISTINCT m.page_id) AS total
  FROM members m JOIN categorylinks cl ON cl.cl_from = m.page_id
  WHERE NOT regexp_matches(cl.cl_to, 'Files_from|CC-BY|Files_with|test_|Uploaded_with|Self-pub|Items_with_OTRS|GFDL|FAL|PD-|uploaded_by_|Flickr_images_reviewed|Flickr_images_uploaded')
    AND NOT EXISTS (SELECT 1 FROM scope s WHERE s.project = m.project AND s.category = cl.cl_to)
  GROUP BY m.project, cl.cl_to HAVING count(DISTINCT m.page_id) >= 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY project ORDER BY total DESC, category) AS INTEGER) AS rank FROM totals)
SELECT project, rank, category, total FROM ranked WHERE rank <= 100
"""

CONTRIBUTOR_COUNTS_SQL = SCOPE_CTES + 'SELECT project, "user", edits FROM human_counts'

CONTRIBUTOR_TIERS_SQL = SCOPE_CTES + r"""
, tiered AS (
  SELECT project, "user", edits,
    CASE WHEN edits >= 1000 THEN '1000+' WHEN edits >= 100 THEN '100+' WHEN edits >= 10 THEN '10+' ELSE 'under 10' END AS tier
  FROM human_counts),
grid AS (SELECT p.project, t.tier FROM projects p, (VALUES ('1000+'), ('100+'), ('10+'), ('under 10')) t(tier)),
agg AS (SELECT project, tier, count(*) AS users, list("user" ORDER BY edits DESC, "user") AS names FROM tiered GROUP BY project, tier)
SELECT g.project, g.tier, coalesce(a.users, 0) AS users, coalesce(a.names, []::VARCHAR[]) AS names,
  NOT (coalesce(a.users, 0) = 0 AND g.tier IN ('1000+', '100+')) AS shown
FROM grid g LEFT JOIN agg a ON a.project = g.project AND a.tier = g.tier
"""

USAGE_RANKING_SQL = SCOPE_CTES + r"""
, uses AS (SELECT DISTINCT gil_to, gil_wiki, gil_page, gil_page_namespace, gil_page_title FROM globalimagelinks),
counted AS (
  SELECT m.project, m.page_title, count(*) AS uses,
    string_agg(u.gil_wiki || ' : ' || CASE WHEN u.gil_page_namespace <> '' THEN u.gil_page_namespace || ':' ELSE '' END
               || u.gil_page_title, ' // ' ORDER BY u.gil_wiki || ' : ' || CASE WHEN u.gil_page_namespace <> ''
               THEN u.gil_page_namespace || ':' ELSE '' END || u.gil_page_title) AS use_list
  FROM members m JOIN uses u ON u.gil_to = m.page_title GROUP BY m.project, m.page_title),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY project ORDER BY uses DESC, page_title) AS INTEGER) AS rank FROM counted)
SELECT project, rank, page_title, uses, use_list FROM ranked WHERE rank <= 24
"""

SINGLE_USE_FILES_SQL = SCOPE_CTES + "SELECT project, page_title, link FROM single_use"

LEAST_CATEGORIZED_SQL = SCOPE_CTES + r"""
, counted AS (
  SELECT f.project, f.page_title, (SELECT count(*) FROM categorylinks cl WHERE cl.cl_from = f.page_id) AS n_categories
  FROM files f),
at_min AS (SELECT * FROM counted c WHERE n_categories = (SELECT min(n_categories) FROM counted c2 WHERE c2.project = c.project)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY project ORDER BY page_title) AS r FROM at_min)
SELECT project, page_title, n_categories FROM ranked WHERE r <= 10
"""

MOST_EDITED_SQL = SCOPE_CTES + r"""
, counted AS (
  SELECT f.project, f.page_title, count(DISTINCT r.rev_id) AS edits
  FROM files f JOIN revision r ON r.rev_page = f.page_id GROUP BY f.project, f.page_title),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY project ORDER BY edits DESC, page_title) AS INTEGER) AS rank FROM counted)
SELECT project, rank, page_title, edits FROM ranked WHERE rank <= 24
"""

LARGEST_IMAGES_SQL = SCOPE_CTES + r"""
, sized AS (
  SELECT m.project, m.page_title, i.img_width AS width, i.img_height AS height, i.img_width * i.img_height AS pixels
  FROM members m JOIN image i ON i.img_name = m.page_title WHERE i.img_width > 0),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY project ORDER BY pixels DESC, page_title) AS INTEGER) AS rank FROM sized)
SELECT project, rank, page_title, width, height, pixels, (pixels + 500000) // 1000000 AS megapixels FROM ranked WHERE rank <= 24
"""

PROJECT_HISTORY_SQL = SCOPE_CTES + r"""
, uploads AS (SELECT f.project, CAST(date_trunc('month', i.img_timestamp) AS DATE) AS month, count(*) AS uploads
              FROM files f JOIN image i ON i.img_name = f.page_title GROUP BY ALL),
counted AS (SELECT DISTINCT f.project, r.rev_id, r.rev_user_text AS u, CAST(date_trunc('month', r.rev_timestamp) AS DATE) AS month
            FROM revision r JOIN files f ON f.page_id = r.rev_page
            WHERE r.rev_user_text IS NOT NULL AND NOT contains(r.rev_user_text, 'bot') AND NOT contains(r.rev_user_text, 'Bot')),
started AS (SELECT project, u, min(month) AS month FROM counted GROUP BY ALL),
span AS (SELECT project, min(month) AS a, max(month) AS b FROM (SELECT project, month FROM uploads UNION ALL SELECT project, month FROM counted) GROUP BY project),
months AS (SELECT project, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month FROM span)
SELECT m.project, m.month, coalesce(p.uploads, 0) AS uploads,
  CAST(sum(coalesce(p.uploads, 0)) OVER (PARTITION BY m.project ORDER BY m.month) AS BIGINT) AS files_total,
  (SELECT count(*) FROM counted c WHERE c.project = m.project AND c.month = m.month) AS edits,
  (SELECT count(DISTINCT u) FROM counted c WHERE c.project = m.project AND c.month = m.month) AS editors,
  (SELECT count(*) FROM started s WHERE s.project = m.project AND s.month = m.month) AS new_editors
FROM months m LEFT JOIN uploads p ON p.project = m.project AND p.month = m.month
"""
