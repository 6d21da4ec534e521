"""Reference SQL for the curation jobs, for checking them in DuckDB over the catalog tables."""

# The six licence rules: priority, literal phrase, whether case is ignored, template, category.
RULES_CTE = r"""
WITH rules(priority, pattern, ignore_case, template, category) AS (VALUES
  (1, 'Department of Harbours', false, 'PD-Harbours', 'Works_of_the_Department_of_Harbours'),
  (2, 'Coastal Survey Office', false, 'PD-Gov-Survey', 'Coastal_Survey_Office_works'),
  (3, 'Office of Lighthouses', false, 'PD-Gov-Lighthouses', 'Lighthouse_office_works'),
  (4, 'harbour board', true, 'PD-Gov-Harbours', 'Harbour_board_works'),
  (5, 'Naval Photographic Unit', false, 'PD-Gov-Navy', 'Naval_Photographic_Unit_images'),
  (6, 'Survey Office', false, 'PD-Gov-Survey', 'Coastal_Survey_Office_works')),
matched AS (
  SELECT t.page_id, min(r.priority) AS priority
  FROM page_text t JOIN rules r
    ON CASE WHEN r.ignore_case THEN contains(lower(t.text), lower(r.pattern)) ELSE contains(t.text, r.pattern) END
  WHERE contains(t.text, '{{PD-Gov-Generic}}')
    AND t.page_id IN (SELECT cl_from FROM categorylinks WHERE cl_to = 'PD-Gov-Generic')
  GROUP BY t.page_id),
targets AS (
  SELECT p.page_namespace AS ns, p.page_title AS title,
    coalesce(t.redirect_to, CASE WHEN p.page_namespace = 14
      THEN nullif(regexp_extract(t.text, '\{\{Category redirect\|([^}|]*)\}\}', 1), '') END) AS target
  FROM wiki_page p LEFT JOIN page_text t ON t.page_id = p.page_id WHERE p.page_namespace IN (10, 14)),
resolved AS (
  SELECT r.priority,
    coalesce(tt.target, r.template) AS template, tt.title IS NULL AS template_missing,
    coalesce(ct.target, r.category) AS category, ct.title IS NULL AS category_missing
  FROM rules r
  LEFT JOIN targets tt ON tt.ns = 10 AND tt.title = replace(r.template, ' ', '_')
  LEFT JOIN targets ct ON ct.ns = 14 AND ct.title = replace(r.category, ' ', '_')),
todo AS (
  SELECT m.page_id, m.priority FROM matched m
  WHERE m.page_id NOT IN (SELECT rev_page FROM revision WHERE contains(rev_comment, 'relicense-run'))),
swapped AS (
  SELECT d.page_id, t.text, '{{' || replace(r.template, '_', ' ') || '}}' AS tpl, r.category,
    replace(t.text, '{{PD-Gov-Generic}}', '{{' || replace(r.template, '_', ' ') || '}}') AS s1
  FROM todo d JOIN page_text t ON t.page_id = d.page_id JOIN resolved r ON r.priority = d.priority),
collapsed AS (
  SELECT page_id, text, category,
    regexp_replace(s1, '(?:' || regexp_replace(tpl, '([\\^$.|?*+()\[\]{}])', '\\\1', 'g') || '\n)+'
                       || regexp_replace(tpl, '([\\^$.|?*+()\[\]{}])', '\\\1', 'g'), tpl, 'g') AS s2
  FROM swapped),
plan AS (
  SELECT page_id, text,
    CASE WHEN contains(s2, '[[Category:' || replace(category, ' ', '_') || ']]')
           OR contains(s2, '[[Category:' || replace(category, '_', ' ') || ']]') THEN s2
         ELSE s2 || chr(10) || '[[Category:' || replace(category, ' ', '_') || ']]' END AS new_text
  FROM collapsed)
"""

MATCH_LICENCE_RULES_SQL = RULES_CTE + r"""
SELECT m.page_id, m.priority, r.template, r.category FROM matched m JOIN rules r ON r.priority = m.priority
"""

RESOLVE_REDIRECTS_SQL = RULES_CTE + """
SELECT priority, template, template_missing, category, category_missing FROM resolved
"""

EXCLUDE_PROCESSED_SQL = RULES_CTE + "SELECT page_id FROM todo"

RELICENSE_EDIT_PLAN_SQL = RULES_CTE + r"""
SELECT page_id, new_text, 'Relicense: PD-Gov-Generic replaced by specific tag (relicense-run)' AS comment
FROM plan WHERE new_text <> text
"""

APPLY_EDITS_SQL = RULES_CTE + r"""
, p AS (SELECT page_id, new_text FROM plan WHERE new_text <> text)
SELECT coalesce(t.page_id, p.page_id) AS page_id,
  CASE WHEN p.page_id IS NOT NULL THEN p.new_text ELSE t.text END AS text,
  p.page_id IS NOT NULL AND (t.page_id IS NULL OR p.new_text IS DISTINCT FROM t.text) AS changed
FROM page_text t FULL OUTER JOIN p ON p.page_id = t.page_id
"""

PAIR_VARIANTS_SQL = r"""
WITH files AS (SELECT page_id, page_title FROM wiki_page WHERE page_namespace = 6),
jpegs AS (SELECT page_id, page_title, left(page_title, length(page_title) - 4) AS stem FROM files
          WHERE suffix(page_title, '.jpg') AND regexp_matches(page_title, '_\(N\d+\)'))
SELECT j.page_id AS jpeg_id, j.page_title AS jpeg_title,
  coalesce(a.page_id, b.page_id) AS tiff_id, coalesce(a.page_title, b.page_title) AS tiff_title
FROM jpegs j
LEFT JOIN files a ON a.page_title = j.stem || '_original.tif'
LEFT JOIN files b ON b.page_title = j.stem || '_original.tiff'
WHERE a.page_id IS NOT NULL OR b.page_id IS NOT NULL
"""

SYNC_VARIANT_CATEGORIES_SQL = PAIR_VARIANTS_SQL.replace("SELECT j.page_id AS jpeg_id", ", pairs AS (SELECT j.page_id AS jpeg_id", 1) + r"""
), sides AS (SELECT jpeg_id AS page_id, tiff_id AS other FROM pairs UNION ALL SELECT tiff_id, jpeg_id FROM pairs),
hidden AS (SELECT p.page_title FROM wiki_page p JOIN page_text t ON t.page_id = p.page_id
           WHERE p.page_namespace = 14 AND contains(t.text, '__HIDDENCAT__')),
adds AS (
  SELECT DISTINCT s.page_id, c.cl_to FROM sides s JOIN categorylinks c ON c.cl_from = s.other
  WHERE c.cl_to NOT IN (SELECT page_title FROM hidden) AND NOT contains(lower(c.cl_to), 'categories')
    AND NOT EXISTS (SELECT 1 FROM categorylinks m WHERE m.cl_from = s.page_id AND m.cl_to = c.cl_to))
SELECT page_id, list(cl_to ORDER BY cl_to) AS added, CAST(count(*) AS INTEGER) AS n_added FROM adds GROUP BY page_id
"""

DEDUCE_CATEGORIES_SQL = r"""
WITH files AS (
  SELECT t.page_id, t.text FROM page_text t JOIN wiki_page p ON p.page_id = t.page_id AND p.page_namespace = 6
  WHERE t.text IS NOT NULL
    AND (length(t.text) - length(replace(t.text, 'Category:', ''))) / 9 <= 2),
named AS (
  SELECT page_id, text,
    replace(trim(split_part(regexp_extract(text, '(?s)''''(.*?)''''', 1), ';', 1), ' '), ' ', '_') AS name,
    regexp_extract(text, '(?s)''''(.*?)''''', 0) AS phrase
  FROM files),
targets AS (
  SELECT p.page_title AS title,
    coalesce(t.redirect_to, nullif(regexp_extract(t.text, '\{\{Category redirect\|([^}|]*)\}\}', 1), '')) AS target
  FROM wiki_page p LEFT JOIN page_text t ON t.page_id = p.page_id WHERE p.page_namespace = 14),
resolved AS (
  SELECT n.page_id, n.text, coalesce(g.target, n.name) AS category
  FROM named n LEFT JOIN targets g ON g.title = n.name WHERE n.phrase <> '' AND n.name <> '')
SELECT r.page_id, r.category,
  EXISTS (SELECT 1 FROM wiki_page w WHERE w.page_namespace = 14 AND w.page_title = r.category) AS category_exists,
  r.text || chr(10) || '[[Category:' || r.category || ']]' AS new_text
FROM resolved r
WHERE NOT contains(r.text, '[[Category:' || replace(r.category, ' ', '_') || ']]')
  AND NOT contains(r.text, '[[Category:' || replace(r.category, '_', ' ') || ']]')
"""

PRUNE_SUBSUMED_SQL = r"""
WITH links AS (SELECT DISTINCT cl_from AS page_id, cl_to AS category FROM categorylinks)
SELECT a.page_id, a.category, arg_min(b.category, (length(b.category), b.category)) AS by
FROM links a JOIN links b ON a.page_id = b.page_id AND length(b.category) > length(a.category)
  AND contains(b.category, a.category)
GROUP BY a.page_id, a.category
"""

SUGGEST_CATEGORIES_SQL = r"""
WITH photos AS (SELECT id, any_value(tags) AS tags FROM photo GROUP BY id),
tags AS (
  SELECT id, pos, translate(tag, '=#', '  ') AS t
  FROM (SELECT id, unnest(tags) AS tag, unnest(range(len(tags))) AS pos FROM photos)),
cands AS (
  SELECT id, pos, replace(upper(left(t, 1)) || substr(t, 2), ' ', '_') AS title FROM tags WHERE length(t) >= 5),
usable AS (
  SELECT DISTINCT p.page_title AS title FROM wiki_page p LEFT JOIN page_text x ON x.page_id = p.page_id
  WHERE p.page_namespace = 14 AND NOT coalesce(contains(x.text, '__HIDDENCAT__'), false)
    AND NOT coalesce(contains(x.text, '{{Categorise}}'), false)),
firsts AS (SELECT c.id, c.title, min(c.pos) AS pos FROM cands c JOIN usable u ON u.title = c.title GROUP BY c.id, c.title)
SELECT id, list(title ORDER BY pos) AS categories FROM firsts GROUP BY id
"""
