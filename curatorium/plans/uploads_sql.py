"""Reference SQL for the upload jobs."""

from .artworks_sql import TRIAGE_FAILURES_SQL

UPLOAD_RETRY_QUEUE_SQL = f"""
WITH log AS (SELECT DISTINCT * FROM upload_attempt),
triaged AS ({TRIAGE_FAILURES_SQL.replace("upload_attempt", "log")}),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY filename) AS n_attempts, bool_or(action = 'done') OVER (PARTITION BY filename) AS finished,
         row_number() OVER (PARTITION BY filename ORDER BY attempted_at DESC, attempt DESC, batch_id DESC, action, wait_s DESC) AS place
  FROM triaged)
SELECT filename, action, n_attempts, attempted_at + to_seconds(wait_s) AS not_before
FROM ranked WHERE place = 1 AND NOT finished AND action <> 'skip'
"""
