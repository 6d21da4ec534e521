"""Reference SQL for the artwork-to-entity jobs and the upload failure triage."""

READ_JSON_TREE_SQL = r"""
WITH parts AS (SELECT file_path, acno, string_split(file_path, '/') AS p FROM artwork)
SELECT file_path, acno FROM parts
WHERE suffix(p[len(p)], 'json')
  AND ((len(p) >= 2 AND regexp_matches(p[len(p) - 1], '^0[0-4]'))
    OR (len(p) >= 3 AND regexp_matches(p[len(p) - 2], '^0[0-4]')))
"""

SCREEN_CTE = r"""
WITH screened AS (
  SELECT *, CASE WHEN all_artists IS NULL THEN 'no_artist' WHEN medium IS NULL THEN 'no_medium'
    WHEN NOT (contains(medium, 'Oil') OR contains(medium, 'oil') OR contains(medium, 'Watercolour')
              OR contains(medium, 'watercolour')) THEN 'medium'
    WHEN contains(title, 'known') THEN 'title' END AS reject_reason
  FROM artwork),
cache AS (
  SELECT c.value AS accession, arg_max(e.entity_id, (e.modified, e.entity_id)) AS entity_id,
    count(DISTINCT e.entity_id) AS n_entities
  FROM entity e, unnest(e.claims) AS u(c)
  WHERE c.property = 'P217'
    AND len(list_filter(e.claims, lambda x: x.property = 'P195' AND x.value = 'Q_collection_aldwyn')) > 0
  GROUP BY c.value),
records AS (
  SELECT acno, arg_min(url, file_path) AS url, arg_min(all_artists, file_path) AS all_artists,
    arg_min(title, file_path) AS title
  FROM screened WHERE reject_reason IS NULL GROUP BY acno),
upserted AS (
  SELECT r.acno, c.entity_id, c.entity_id IS NULL AS is_new, r.url, r.title, r.all_artists FROM records r
  LEFT JOIN cache c ON c.accession = r.acno)
"""

SCREEN_ARTWORKS_SQL = SCREEN_CTE + "SELECT file_path, acno, reject_reason FROM screened"

LAST_PER_KEY_SQL = SCREEN_CTE + "SELECT accession, entity_id, n_entities FROM cache"

MISSING_CLAIMS_SQL = SCREEN_CTE + r"""
, wanted AS (
  SELECT u.acno, u.entity_id, u.url, w.property, w.value
  FROM upserted u, (VALUES ('P276', 'Q_collection_aldwyn'), ('P31', 'Q_painting')) w(property, value)),
present AS (SELECT DISTINCT e.entity_id, c.property FROM entity e, unnest(e.claims) AS u(c))
SELECT acno, property, value, url AS ref_url, DATE '2027-01-01' AS retrieved FROM wanted w
WHERE w.entity_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM present p WHERE p.entity_id = w.entity_id AND p.property = w.property)
"""

NORMALIZE_CASE_SQL = r"""
SELECT file_path, array_to_string(list_transform(string_split(title, ' '), lambda w, i:
  CASE WHEN starts_with(w, 'HMS') OR starts_with(w, 'RNLI') OR starts_with(w, 'UK') THEN w
       WHEN i > 1 AND lower(w) IN ('a', 'an', 'and', 'at', 'by', 'for', 'in', 'near', 'of', 'on', 'the', 'to')
         THEN lower(w)
       ELSE left(w, 1) || lower(substr(w, 2)) END), ' ') AS title_case
FROM artwork
"""

TRIAGE_FAILURES_SQL = r"""
WITH t AS (SELECT *, coalesce(code, '') || ' ' || message AS s, attempt AS n FROM upload_attempt),
a AS (
  SELECT *, CASE WHEN code = 'ok' THEN 'done'
    WHEN contains(s, 'ratelimited') THEN 'retry'
    WHEN contains(s, '429') THEN 'retry'
    WHEN contains(s, 'was-deleted') OR contains(s, 'fileexists-shared-forbidden') OR contains(s, 'fileexists-no-change')
      THEN 'skip'
    WHEN contains(s, 'exists') THEN CASE WHEN n > 10 THEN 'skip' ELSE 'force' END
    WHEN contains(s, 'image/png') OR contains(s, 'image/tiff') THEN 'wrong_format'
    WHEN contains(s, 'verification-error') OR contains(s, 'chunk-too-small')
      THEN CASE WHEN n > 1 THEN 'redownload' ELSE 'retry' END
    WHEN n > 4 THEN 'skip'
    WHEN contains(lower(s), 'duplicate') OR contains(lower(s), 'nochange') THEN 'skip'
    ELSE 'retry' END AS action
  FROM t)
SELECT batch_id, filename, attempt, attempted_at, action,
  CAST(CASE WHEN code = 'ok' THEN 0
       WHEN contains(s, 'ratelimited') THEN least(60 * n, 300)
       WHEN contains(s, '429') THEN least(30 * n, 300)
       WHEN action = 'retry' THEN 1 ELSE 0 END AS INTEGER) AS wait_s
FROM a
"""
