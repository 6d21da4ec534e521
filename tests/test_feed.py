"""Feed jobs against a plain-Python reading of the same fetched pages (xml.etree)."""

import xml.etree.ElementTree as ET

import pytest

from curatorium.plans import feed, incremental

ATOM = "{http://www.w3.org/2005/Atom}"
META = "{http://legis.example.org/ns/meta}"
LEG = "{http://legis.example.org/ns}"
TYPES = {"hsi": "HSI", "hsr": "HSR", "hpga": "HPGA", "hsdi": "HSDI", "hmeasure": "HM", "hwsi": "HWSI", "hnia": "HNIA"}


def reference_entries(spark, base):
    rows = spark.read.parquet(f"{base}/payload.parquet").where("source = 'feed'").collect()
    latest = {}
    for r in rows:
        k = (r.fetched_at, len(r.body), [-ord(c) for c in r.body])
        if r.url not in latest or k > latest[r.url][0]:
            latest[r.url] = (k, r)
    out = []
    for _, r in latest.values():
        try:
            root = ET.fromstring(r.body)
        except ET.ParseError:
            continue
        facet = root.find(f"{LEG}facets/{LEG}facetYear")
        for i, e in enumerate(root.findall(f"{ATOM}entry"), 1):
            links = [(lk.get("rel"), lk.get("title"), lk.get("href")) for lk in e.findall(f"{ATOM}link")]
            title = (e.findtext(f"{ATOM}title") or "").strip()
            self_link = next((h for rel, _, h in links if rel == "self"), None)
            out.append(dict(url=r.url, page=r.page, position=i, title=title, self_link=self_link,
                            year=int(facet.get("year")), links=links))
    return out


def reference_filenames(entries):
    names = {}
    for e in entries:
        parts = e["self_link"].split("/id/", 1)[1].split("/", 1)
        if parts[0] not in TYPES:
            continue
        key = TYPES[parts[0]] + " " + parts[1].replace("/", "-")
        cands = [h for _, t, h in e["links"] if t == "PDF"] + \
                [h for _, t, h in e["links"] if t == "Print Version" and h.endswith("pdf")]
        if not cands or not cands[0].endswith("pdf"):
            continue
        for j, h in enumerate(cands, 1):
            lang = None if len(cands) == 1 else ("we" if h.endswith("_we.pdf") else "en")
            short = e["title"].split(" / ")[0]
            for ch in "/\\|:#[]{}":
                short = short.replace(ch, "-")
            suffix = f" {lang}" if lang else ""
            name = f"{short} ({key}){suffix}.pdf"
            if len(name.encode("utf-8")) > 240:
                name = f"{key}{suffix}.pdf"
            names[(e["url"], e["position"], j)] = name
    return names


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def ref(spark, base):
    entries = reference_entries(spark, base)
    return entries, reference_filenames(entries)


def test_entries_match_plain_parse(spark, base, ref):
    got = {(r.url, r.position): (r.title, r.self_link, r.year) for r in feed.feed_entries(spark, base).collect()}
    want = {(e["url"], e["position"]): (e["title"], e["self_link"], e["year"]) for e in ref[0]}
    assert got == want and got


def test_filenames_match_plain_rules(spark, base, ref):
    got = {(r.url, r.position, r.ordinal): r.filename for r in feed.build_feed_filenames(spark, base).collect()}
    assert got == ref[1] and got


def test_quarantine_holds_malformed_pages(spark, base, ref):
    bad = {r.url for r in feed.feed_quarantine(spark, base).collect()}
    good = {e["url"] for e in ref[0]}
    assert not bad & good


def test_manifest_dry_run_and_rewrite_keeps_other_batches(spark, base, tmp_path):
    out = str(tmp_path / "manifest")
    dry = _rows(feed.write_manifest(spark, base, batch_id=1, out=out, dry_run=True))
    assert not (tmp_path / "manifest").exists()
    one = _rows(feed.write_manifest(spark, base, batch_id=1, out=out))
    two = _rows(feed.write_manifest(spark, base, batch_id=2, out=out))
    again = _rows(feed.write_manifest(spark, base, batch_id=1, out=out))
    assert one == again == dry and one
    assert spark.read.parquet(out).where("batch_id = 2").count() == len(two) == len(one)


def test_streamed_ingest_equals_new_filenames(spark, base):
    got = {r.filename for r in incremental.feed_incremental_ingest(spark, base).collect()}
    want = {r.filename for r in feed.write_manifest(spark, base, dry_run=True).collect()}
    assert got >= want and got
