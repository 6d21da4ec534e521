"""Reference SQL for the incremental jobs: each equals its batch counterpart over the whole table."""

from .dashboard_sql import CONTRIBUTOR_COUNTS_SQL
from .photos_sql import SCREEN_PHOTOS_SQL

REVISION_INCREMENTAL_LOAD_SQL = """
SELECT rev_id, any_value(rev_page) AS rev_page, any_value(rev_timestamp) AS rev_timestamp,
  any_value(rev_user_text) AS rev_user_text, any_value(rev_comment) AS rev_comment, any_value(rev_minor) AS rev_minor
FROM revision GROUP BY rev_id
"""

PHOTO_INCREMENTAL_SCREEN_SQL = SCREEN_PHOTOS_SQL
CONTRIBUTOR_COUNTS_STREAM_SQL = CONTRIBUTOR_COUNTS_SQL
