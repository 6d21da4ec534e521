"""Reference SQL for the photo ingest jobs, for checking them in DuckDB."""

PHOTO_CTE = r"""
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY id) AS _r FROM photo) WHERE _r = 1),
gated AS (
  SELECT *, CASE license WHEN '4' THEN '{{CC-BY-2.0}}' WHEN '5' THEN '{{CC-BY-SA-2.0}}'
      WHEN '7' THEN '{{Flickr-no known copyright restrictions}}' WHEN '9' THEN '{{CC0}}'
      WHEN '10' THEN '{{PD-user|1=' || owner.username || '}}' END AS template,
    CASE WHEN license IN ('4', '5', '7', '9', '10') THEN NULL ELSE 'licence' END AS licence_reason,
    CASE WHEN posted > 100000000000 THEN posted ELSE posted * 1000 END AS order_ms
  FROM p),
screened AS (
  SELECT *, CASE WHEN licence_reason IS NOT NULL THEN 'licence'
                 WHEN title IS NOT NULL AND contains(title, 'Group Invite') THEN 'group_invite'
                 WHEN originalformat IS NULL OR originalformat <> 'jpg' THEN 'format' END AS reject_reason
  FROM gated),
repaired AS (
  SELECT *,
    CASE WHEN NOT (regexp_matches(coalesce(title, ''), '^(CIMG|SAM_|GEDC|SONY DSC|_MG_|Image|IMG|DSC|\d{6})')
                   OR length(coalesce(title, '')) < 3) THEN coalesce(title, '')
         WHEN length(split_part(coalesce(description, ''), chr(10), 1)) > 2
              AND NOT starts_with(coalesce(description, ''), 'SONY DSC')
           THEN regexp_replace(split_part(coalesce(description, ''), chr(10), 1), '^[\s_]+|[\s_]+$', '', 'g')
         ELSE owner.username END AS base
  FROM screened),
cleaned AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(regexp_replace(regexp_replace(base,
      '[/|:#]', '-', 'g'), '&[Cc].?;', 'etc', 'g'), '& ', 'and ', 'g'), '[\[{]', '(', 'g'), '[\]}]', ')', 'g'),
      '\.;|,;|;;', ';', 'g'), ' ; ', '; ', 'g'), '[_ ]{2,}', ' ', 'g'), '-{2,}', '-', 'g') AS clean
  FROM repaired),
cut AS (
  SELECT *, CASE WHEN length(coalesce(clean, '')) <= 200 THEN coalesce(clean, '')
                 ELSE regexp_extract(substr(clean, 1, 201), '(?s)^(.*) ', 1) END AS short
  FROM cleaned),
named AS (
  SELECT *, CASE WHEN length(short) < 2 THEN 'Photo' ELSE short END || ' (' || id || ').jpg' AS filename FROM cut),
names AS (
  SELECT n.id, n.filename,
    CASE WHEN EXISTS (SELECT 1 FROM wiki_page w WHERE w.page_namespace = 6 AND w.page_title = replace(n.filename, ' ', '_'))
           THEN 'name_exists'
         WHEN EXISTS (SELECT 1 FROM named o WHERE o.filename = n.filename AND (o.order_ms, o.id) < (n.order_ms, n.id))
           THEN 'name_repeated'
         ELSE 'new' END AS status
  FROM named n),
content AS (
  SELECT n.id,
    coalesce((SELECT min(img_name) FROM image i WHERE lower(i.img_sha1) = lower(n.media_sha1)),
             (SELECT 'batch:' || arg_min(o.id, (o.order_ms, o.id)) FROM named o
              WHERE lower(o.media_sha1) = lower(n.media_sha1) AND (o.order_ms, o.id) < (n.order_ms, n.id))) AS duplicate_of
  FROM named n WHERE n.media_sha1 IS NOT NULL)
"""

GATE_LICENCES_SQL = PHOTO_CTE + "SELECT id, template, licence_reason AS reject_reason FROM gated"
SCREEN_PHOTOS_SQL = PHOTO_CTE + "SELECT id, reject_reason FROM screened"
REPAIR_TITLES_SQL = PHOTO_CTE + "SELECT id, base FROM repaired"
REWRITE_TEXT_SQL = PHOTO_CTE + "SELECT id, clean FROM cleaned"
BUILD_PHOTO_FILENAMES_SQL = PHOTO_CTE + "SELECT id, filename FROM named"
EXCLUDE_KNOWN_NAMES_SQL = PHOTO_CTE + "SELECT id, filename, status FROM names"
EXCLUDE_KNOWN_CONTENT_SQL = PHOTO_CTE + "SELECT id, duplicate_of IS NOT NULL AS duplicate, duplicate_of FROM content"

NORMALIZE_DATES_SQL = PHOTO_CTE + r"""
SELECT id,
  CASE WHEN NOT regexp_matches(taken, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN NULL
       WHEN substr(taken, 6, 2) = '00' THEN substr(taken, 1, 4)
       WHEN try_strptime(taken, '%Y-%m-%d %H:%M:%S') IS NULL THEN NULL
       WHEN substr(taken, 12, 8) = '00:00:00' THEN substr(taken, 1, 10)
       ELSE taken END AS taken_text,
  CAST(to_timestamp(floor(order_ms / 1000)) AT TIME ZONE 'UTC' AS DATE) AS posted_date
FROM gated
"""

RESOLVE_FIELDS_SQL = PHOTO_CTE + r"""
SELECT id, CASE WHEN description IS NOT NULL AND trim(regexp_replace(description, '\s', ' ', 'g')) <> '' THEN description
                WHEN len(sets) > 0 THEN sets[1] ELSE '{{Description missing}}' END AS description
FROM p
"""

CLEAN_MARKUP_SQL = PHOTO_CTE + r"""
SELECT id, regexp_replace(regexp_replace(regexp_replace(description, '(?s)<.*?>', '', 'g'), '\n( *\n)+', chr(10), 'g'),
                          '^[\s_]+|[\s_]+$', '', 'g') AS clean_description
FROM p WHERE description IS NOT NULL
"""

RUN_SUMMARY_SQL = PHOTO_CTE + r"""
SELECT coalesce(s.reject_reason, CASE WHEN n.status <> 'new' THEN n.status END,
                CASE WHEN c.duplicate_of IS NOT NULL THEN 'content_duplicate' END, 'accepted') AS outcome,
  count(*) AS n
FROM screened s JOIN names n ON n.id = s.id LEFT JOIN content c ON c.id = s.id
GROUP BY 1
"""
