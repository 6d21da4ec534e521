"""Reference SQL for the duplicate-detection jobs, for checking them in DuckDB."""

ELIGIBLE_CTE = r"""
WITH eligible AS (
  SELECT * FROM image
  WHERE img_phash IS NOT NULL AND regexp_matches(lower(regexp_extract(img_name, '\.([^.]*)$', 1)), 'jpg|jpeg|tif|png|gif'))
"""

DUPLICATE_GROUPS_SQL = ELIGIBLE_CTE + r"""
SELECT img_phash AS phash, lower(lpad(hex(img_phash), 16, '0')) AS hash_hex, count(DISTINCT img_name) AS n_files,
  list(DISTINCT img_name ORDER BY img_name) AS titles
FROM eligible GROUP BY img_phash HAVING count(DISTINCT img_name) >= 2
"""

SHA1_DUPLICATE_GROUPS_SQL = r"""
SELECT lower(img_sha1) AS sha1, count(DISTINCT img_name) AS n_files, list(DISTINCT img_name ORDER BY img_name) AS titles,
  min(img_name) AS keep
FROM image GROUP BY lower(img_sha1) HAVING count(DISTINCT img_name) >= 2
"""

PAIRS_CTE = ELIGIBLE_CTE + r"""
, hashes AS (SELECT DISTINCT img_phash AS h FROM eligible),
pairs AS (
  SELECT a.h AS hash_a, b.h AS hash_b, CAST(bit_count(xor(a.h, b.h)) AS INTEGER) AS distance
  FROM hashes a JOIN hashes b ON xor(a.h, -9223372036854775807 - 1) < xor(b.h, -9223372036854775807 - 1)
  WHERE bit_count(xor(a.h, b.h)) BETWEEN 1 AND 6)
"""

NEAR_DUPLICATE_PAIRS_SQL = PAIRS_CTE + "SELECT hash_a, hash_b, distance FROM pairs"

NEAR_DUPLICATE_SETS_SQL = PAIRS_CTE + r"""
, seeds AS (
  SELECT hash_b AS hash, arg_min(hash_a, xor(hash_a, -9223372036854775807 - 1)) AS seed,
    arg_min(distance, xor(hash_a, -9223372036854775807 - 1)) AS distance
  FROM pairs GROUP BY hash_b),
titles AS (SELECT img_phash AS h, min(img_name) AS t FROM eligible GROUP BY img_phash)
SELECT s.hash, s.seed, s.distance, a.t AS title, b.t AS seed_title
FROM seeds s JOIN titles a ON a.h = s.hash JOIN titles b ON b.h = s.seed
"""

SEARCH_FILES_SQL = r"""
SELECT p.page_id, p.page_title, i.img_width
FROM wiki_page p JOIN image i ON i.img_name = p.page_title
WHERE p.page_namespace = 6 AND list_contains(regexp_split_to_array(lower(p.page_title), '[^\p{L}\p{Nd}]+'), 'harbour')
  AND lower(i.img_mime) = 'image/jpeg' AND i.img_width >= 320
"""

BLOCKS_CTE = r"""
WITH jpeg AS (
  SELECT page_id, page_title FROM wiki_page
  WHERE page_namespace = 6 AND regexp_matches(lower(page_title), '\.(jpg|jpeg)$')),
seeds AS (
  SELECT DISTINCT regexp_extract(page_title, '^(\d{6}-[A-Z])-', 1) AS block_key FROM jpeg
  WHERE regexp_extract(page_title, '^(\d{6}-[A-Z])-', 1) <> ''),
members AS (
  SELECT s.block_key, j.page_id, j.page_title
  FROM seeds s JOIN jpeg j ON contains(j.page_title, s.block_key)
  JOIN page_text t ON t.page_id = j.page_id AND contains(t.text, 'PD-Gov')),
blocks AS (
  SELECT s.block_key, count(DISTINCT m.page_id) AS n_files,
    CASE WHEN count(DISTINCT m.page_id) < 2 THEN 'too_small' WHEN count(DISTINCT m.page_id) > 9900 THEN 'too_large'
         ELSE 'ok' END AS status
  FROM seeds s LEFT JOIN members m ON m.block_key = s.block_key GROUP BY s.block_key),
hashed AS (
  SELECT m.block_key, m.page_title, i.img_phash, i.img_dhash
  FROM members m JOIN blocks b ON b.block_key = m.block_key AND b.status = 'ok'
  LEFT JOIN image i ON i.img_name = m.page_title),
labelled AS (
  SELECT h.block_key, h.page_title,
    CASE WHEN h.img_phash IS NOT NULL AND (SELECT count(DISTINCT x.page_title) FROM hashed x
              WHERE x.block_key = h.block_key AND x.img_phash = h.img_phash) >= 2 THEN 'phash'
         WHEN h.img_dhash IS NOT NULL AND (SELECT count(DISTINCT x.page_title) FROM hashed x
              WHERE x.block_key = h.block_key AND x.img_dhash = h.img_dhash) >= 2 THEN 'dhash' END AS kind,
    h.img_phash, h.img_dhash
  FROM hashed h)
"""

CANDIDATE_BLOCKS_SQL = BLOCKS_CTE + "SELECT block_key, n_files, status FROM blocks"

DUAL_HASH_GROUPS_SQL = BLOCKS_CTE + r"""
SELECT block_key, page_title, kind,
  lower(lpad(hex(CASE WHEN kind = 'phash' THEN img_phash ELSE img_dhash END), 16, '0')) AS hash_hex
FROM labelled WHERE kind IS NOT NULL
"""

EXCLUDE_LINKED_CTE = ELIGIBLE_CTE + r"""
, groups AS (
  SELECT img_phash AS phash FROM eligible GROUP BY img_phash HAVING count(DISTINCT img_name) >= 2),
members AS (SELECT DISTINCT e.img_phash AS phash, e.img_name AS page_title FROM eligible e JOIN groups g ON g.phash = e.img_phash),
texts AS (
  SELECT m.phash, m.page_title, t.text
  FROM members m LEFT JOIN wiki_page p ON p.page_title = m.page_title AND p.page_namespace = 6
  LEFT JOIN page_text t ON t.page_id = p.page_id),
kept AS (
  SELECT x.phash, x.page_title FROM texts x
  WHERE x.text IS NULL OR NOT (
    contains(x.text, '{{Derivative versions') OR contains(x.text, '<gallery')
    OR EXISTS (SELECT 1 FROM members o WHERE o.phash = x.phash AND o.page_title <> x.page_title
               AND contains(replace(x.text, ' ', '_'), replace(o.page_title, ' ', '_')))))
"""

EXCLUDE_LINKED_SQL = EXCLUDE_LINKED_CTE + "SELECT phash, page_title FROM kept"

DUPLICATE_TAG_PLAN_SQL = EXCLUDE_LINKED_CTE + r"""
, pages AS (
  SELECT p.page_id, k.phash, t.text
  FROM kept k JOIN wiki_page p ON p.page_title = k.page_title AND p.page_namespace = 6
  JOIN page_text t ON t.page_id = p.page_id
  WHERE t.text IS NOT NULL AND NOT contains(t.text, '[[Category:Exact_duplicates_by_hash')
    AND p.page_id NOT IN (SELECT rev_page FROM revision WHERE contains(rev_comment, 'dup-hash-tag'))),
first AS (SELECT page_id, arg_min(phash, xor(phash, -9223372036854775807 - 1)) AS phash, arg_min(text, xor(phash, -9223372036854775807 - 1)) AS text FROM pages GROUP BY page_id)
SELECT page_id,
  replace(replace(text, '[[Category:Files_needing_duplicate_check]]', ''), '[[Category:Files needing duplicate check]]', '')
    || chr(10) || '[[Category:Exact_duplicates_by_hash|' || lower(lpad(hex(phash), 16, '0')) || ']]' AS new_text,
  'Tagging exact duplicate (dup-hash-tag)' AS comment
FROM first
"""

BLOCKED_DUPLICATE_TAG_PLAN_SQL = BLOCKS_CTE + r"""
, tagged AS (
  SELECT l.block_key, p.page_id, t.text, l.kind,
    lower(lpad(hex(CASE WHEN l.kind = 'phash' THEN l.img_phash ELSE l.img_dhash END), 16, '0')) AS hash_hex
  FROM labelled l JOIN wiki_page p ON p.page_title = l.page_title AND p.page_namespace = 6
  JOIN page_text t ON t.page_id = p.page_id
  WHERE l.kind IS NOT NULL AND t.text IS NOT NULL AND NOT contains(t.text, '[[Category:Duplicates_within_block')
    AND p.page_id NOT IN (SELECT rev_page FROM revision WHERE contains(rev_comment, 'dup-hash-tag'))),
first AS (SELECT page_id, arg_min(block_key || chr(1) || kind || ':' || hash_hex, block_key) AS label,
                 arg_min(text, block_key) AS text FROM tagged GROUP BY page_id)
SELECT page_id,
  replace(replace(text, '[[Category:Files_needing_duplicate_check]]', ''), '[[Category:Files needing duplicate check]]', '')
    || chr(10) || '[[Category:Duplicates_within_block|' || split_part(label, chr(1), 2) || ']]' AS new_text,
  'Tagging block duplicate (dup-hash-tag)' AS comment
FROM first
"""

DUPLICATE_MERGE_PLAN_SQL = f"""
WITH g AS ({SHA1_DUPLICATE_GROUPS_SQL}),
copies AS (SELECT * FROM (SELECT unnest(titles) AS filename, keep FROM g) WHERE filename <> keep),
held AS (SELECT DISTINCT p.page_title AS title, c.cl_to AS category FROM wiki_page p JOIN categorylinks c ON c.cl_from = p.page_id WHERE p.page_namespace = 6)
SELECT filename, keep, (SELECT count(*) FROM (SELECT DISTINCT * FROM globalimagelinks) u WHERE u.gil_to = filename) AS n_uses,
  coalesce((SELECT list(h.category ORDER BY h.category) FROM held h WHERE h.title = filename
            AND NOT EXISTS (SELECT 1 FROM held k WHERE k.title = keep AND k.category = h.category)), []::VARCHAR[]) AS categories
FROM copies
"""
