import re

import pytest

from comparing import assert_same
from curatorium.plans import recordings, recordings_sql

CASES = ["explode_recording_pages", "normalize_urls", "recording_licences", "recording_filenames", "exclude_known_ids",
         "album_records", "number_within", "distinct_discoveries"]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, base, duck, name):
    assert_same(getattr(recordings, name)(spark, base), duck, getattr(recordings_sql, name.upper() + "_SQL"))


def test_harvest_links_matches_plain_regex(spark, base):
    rows = spark.read.parquet(f"{base}/payload.parquet").where("source in ('album', 'drug', 'member')").collect()
    latest = {}
    for r in rows:
        k = (r.fetched_at, len(r.body), [-ord(c) for c in r.body])
        if r.url not in latest or k > latest[r.url][0]:
            latest[r.url] = (k, r.body)
    want = set()
    for url, (_, body) in latest.items():
        text = re.sub(r"(?is)<script\b.*?</script>|<!--.*?-->", "", body)
        for i, m in enumerate(re.finditer(r'(?<![\w-])(href|src)="([^"]*)"', text), 1):
            want.add((url, i, m.group(1), m.group(2)))
    got = {tuple(r) for r in recordings.harvest_links(spark, base).collect()}
    assert got == want and got


def test_recording_manifest_accepts_only_clean_rows(spark, base):
    m = recordings.recording_ingest_manifest(spark, base)
    assert m.count() == recordings.explode_recording_pages(spark, base).count()
    ok = m.where("outcome = 'accepted'")
    assert ok.count() > 0 and ok.where("source IS NULL OR description IS NULL").count() == 0
    assert ok.select("filename").distinct().count() == ok.count()
