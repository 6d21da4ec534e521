"""Reference SQL for the catalog loading job and the usage reader."""

CATALOG_LOAD_VALIDATE_SQL = r"""
WITH wp AS (SELECT count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM wiki_page)) AS d FROM wiki_page),
cl AS (SELECT count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM categorylinks)) AS d,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM categorylinks) x
          WHERE x.cl_from NOT IN (SELECT page_id FROM wiki_page)) AS q FROM categorylinks),
rv AS (SELECT count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM revision)) AS d,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM revision) x
          WHERE x.rev_page NOT IN (SELECT page_id FROM wiki_page)) AS q FROM revision),
im AS (SELECT count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM image)) AS d,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM image) x
          WHERE x.img_name NOT IN (SELECT page_title FROM wiki_page WHERE page_namespace = 6)) AS q FROM image),
gl AS (SELECT count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM globalimagelinks)) AS d FROM globalimagelinks)
SELECT 'wiki_page' AS table_name, n AS rows_in, n - d AS repeats, 0 AS quarantined, d AS rows_out FROM wp
UNION ALL SELECT 'categorylinks', n, n - d, q, d - q FROM cl
UNION ALL SELECT 'revision', n, n - d, q, d - q FROM rv
UNION ALL SELECT 'image', n, n - d, q, d - q FROM im
UNION ALL SELECT 'globalimagelinks', n, n - d, 0, d FROM gl
"""

