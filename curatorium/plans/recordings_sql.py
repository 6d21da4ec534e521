"""Reference SQL for the recording and album jobs, using DuckDB's JSON functions."""

LATEST_CTE = r"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, length(body) DESC, body) AS rn
                 FROM payload WHERE source = 'recordings') WHERE rn = 1 AND json_valid(body)),
idx AS (
  SELECT url, body, unnest(range(CAST(coalesce(json_array_length(body, '$.recordings'), 0) AS BIGINT))) AS i
  FROM latest),
recs AS (
  SELECT url, CAST(json_extract(body, '$.page') AS INTEGER) AS page, CAST(i + 1 AS INTEGER) AS position,
    json_extract(body, '$.recordings[' || i || ']') AS r
  FROM idx),
flat AS (
  SELECT url, page, position, r->>'id' AS id, regexp_replace(r->>'id', '\D', '', 'g') AS ref, r->>'gen' AS gen,
    r->>'sp' AS sp, r->>'en' AS en, r->>'rec' AS rec, r->>'lic' AS lic, r->>'file' AS file, r->>'url' AS item_url
  FROM recs)
"""

EXPLODE_RECORDING_PAGES_SQL = LATEST_CTE + "SELECT url, page, position, id, ref, gen, sp, en, rec, lic, file FROM flat"

NORMALIZE_URLS_SQL = LATEST_CTE + r"""
SELECT url, position,
  CASE WHEN starts_with(file, '//') THEN 'https:' || file WHEN starts_with(file, '/') THEN 'https://audio.example.org' || file
       ELSE file END AS source_url,
  CASE WHEN starts_with(item_url, '//') THEN 'https:' || item_url
       WHEN starts_with(item_url, '/') THEN 'https://audio.example.org' || item_url ELSE item_url END AS page_url
FROM flat
"""

RECORDING_LICENCES_SQL = LATEST_CTE + r"""
SELECT url, position,
  CASE WHEN contains(lic, 'by-sa/4') THEN '{{Cc-by-sa-4.0}}' WHEN contains(lic, 'by-sa/3') THEN '{{Cc-by-sa-3.0}}' END
    AS template,
  CASE WHEN contains(lic, 'by-sa/4') OR contains(lic, 'by-sa/3') THEN NULL ELSE 'licence' END AS reject_reason
FROM flat
"""

RECORDING_FILENAMES_SQL = LATEST_CTE + r"""
, t AS (SELECT url, position, gen || ' ' || sp || ' - ' || en || ' XC' || ref AS title FROM flat)
SELECT url, position, title || '.mp3' AS filename,
  coalesce(EXISTS (SELECT 1 FROM wiki_page w WHERE w.page_namespace = 6
    AND w.page_title IN (replace(title || '.mp3', ' ', '_'), replace(title || '.ogg', ' ', '_'))), false) AS exists
FROM t
"""

EXCLUDE_KNOWN_IDS_SQL = LATEST_CTE + r"""
, audio AS (SELECT page_id, page_title FROM wiki_page
            WHERE page_namespace = 6 AND regexp_matches(lower(page_title), '\.(mp3|ogg|oga)$')),
mentions AS (SELECT DISTINCT page_id, unnest(regexp_extract_all(page_title, 'XC(\d*)', 1)) AS ref FROM audio),
hits AS (SELECT ref, count(DISTINCT page_id) AS hits FROM mentions GROUP BY ref),
firsts AS (SELECT ref, arg_min(url, (page, position, url)) AS u, arg_min(position, (page, position, url)) AS p
           FROM flat GROUP BY ref)
SELECT f.url, f.position, f.ref, coalesce(h.hits, 0) AS hits,
  coalesce(h.hits, 0) <= 1 AND x.u = f.url AND x.p = f.position AS keep
FROM flat f LEFT JOIN hits h ON h.ref = f.ref JOIN firsts x ON x.ref = f.ref
"""

ALBUM_RECORDS_SQL = r"""
WITH latest AS (
  SELECT url, regexp_extract(body, '(?s)_feedPhotos = (.*?);\s*</script>', 1) AS rec FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, length(body) DESC, body) AS rn
    FROM payload WHERE source = 'album') WHERE rn = 1),
ok AS (SELECT url, rec FROM latest WHERE json_valid(rec) AND json_extract(rec, '$.items') IS NOT NULL
       AND json_type(rec) = 'OBJECT'),
items AS (SELECT url, rec, unnest(range(CAST(coalesce(json_array_length(rec, '$.items'), 0) AS BIGINT))) AS i FROM ok)
SELECT url, CAST(i + 1 AS INTEGER) AS position, rec->>'$.title' AS album, rec->>'$.author[0].name' AS author,
  json_extract_string(rec, '$.items[' || i || '].title') AS title,
  json_extract_string(rec, '$.items[' || i || '].htmlCaption') AS caption,
  json_extract_string(rec, '$.items[' || i || '].cc') AS cc,
  make_timestamp(TRY_CAST(json_extract_string(rec, '$.items[' || i || '].timestamp') AS BIGINT) * 1000) AS taken,
  json_extract_string(rec, '$.items[' || i || '].media.thumbnail[0].url') AS thumb
FROM items
"""

NUMBER_WITHIN_SQL = ALBUM_RECORDS_SQL.replace("SELECT url, CAST(i + 1 AS INTEGER) AS position, rec->>'$.title'",
                                              ", recs AS (SELECT url, CAST(i + 1 AS INTEGER) AS position, rec->>'$.title'",
                                              1) + r"""
)
SELECT url, position, CAST(row_number() OVER (PARTITION BY url ORDER BY thumb, position) AS INTEGER) AS ordinal FROM recs
"""

DISTINCT_DISCOVERIES_SQL = r"""
SELECT url, arg_min(source, (fetched_at, source)) AS source, min(fetched_at) AS first_fetched, count(*) AS sightings
FROM payload GROUP BY url
"""
