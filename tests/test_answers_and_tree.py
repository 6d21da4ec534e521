"""Photo answers, photo ids in the catalog and faults of the category tree, on hand-written rows."""

import datetime as dt
import re

import numpy as np
from pyspark.sql import functions as F

from comparing import table_df
from curatorium.operators import feed, ingest, tree
from curatorium.sources import responses
from curatorium.sources.catalog import SCHEMAS
from curatorium.streaming import incremental as streams

T0 = dt.datetime(2020, 1, 1)
# Invented API answers.
INFO = ('<rsp stat="ok"><photo id="1" license="4" originalformat=""><owner nsid="n1" username="u"/><title> Mill &amp; quay\n</title><description></description>'
        '<dates posted="12.5" taken="2020"/><tags><tag raw=" b">b</tag><tag raw="a">a</tag><tag raw="a">a</tag></tags><urls><url type="photopage">https://x.example/1</url></urls></photo></rsp>')


def test_latest_usable_answer_of_each_method_counts(spark):
    at = lambda minute: T0 + dt.timedelta(minutes=minute)
    fail = '<rsp stat="fail"><err code="105" msg="busy"/></rsp>'
    rows = [("1", "info", INFO.replace("Mill", "Old"), at(0)), ("1", "info", INFO, at(1)), ("1", "info", fail, at(2)), ("1", "info", INFO[:200], at(3)), ("1", "info", INFO, at(1)),
            ("1", "sizes", '<rsp stat="ok"><sizes><size source="s" width="1" height="2"/><size source="m" width="30" height="x"/></sizes></rsp>', at(0)),
            ("1", "contexts", '<rsp stat="ok"><set title="B"/><pool title="P"/><set title="A"/></rsp>', at(0)), ("1", "location", fail, at(0)),
            ("2", "sizes", '<rsp stat="ok"><sizes></sizes></rsp>', at(0)), ("3", "info", fail, at(0)), ("4", "info", '<rsp stat="ok"></rsp>', at(0)), ("5", "info", None, at(0))]
    answers = table_df(spark, "photo_response", rows)
    got = {r.id: r.asDict() for r in responses.assemble_records(answers).collect()}
    assert got.keys() == {"1", "4"}
    assert got["1"] == dict(id="1", license="4", originalformat=None, title="Mill & quay", description=None, taken="2020", posted=None, url="https://x.example/1", nsid="n1",
                            username="u", realname=None, source="m", width=30, height=None, tags=[" b", "a", "a"], sets=["B", "A"], pools=["P"], latitude=None, longitude=None)
    assert {k for k, v in got["4"].items() if v} == {"id"} and got["4"]["tags"] == []
    assert sorted((r.photo_id, r.method, r.reason) for r in responses.unusable_answers(answers).collect()) == [
        ("1", "info", "error 105 (busy)"), ("1", "info", "malformed_xml"), ("1", "location", "error 105 (busy)"), ("3", "info", "error 105 (busy)"), ("5", "info", "malformed_xml")]


def test_photo_ids_are_found_as_whole_digit_runs(spark):
    ids = ["12", "123", "77", "900", "5"]
    photo = spark.createDataFrame([(i,) for i in [*ids, "12"]], "id string")
    pages = [(1, 6, "scan12_b.jpg"), (2, 6, "x1234.jpg"), (3, 6, "y.jpg"), (4, 0, "12"), (5, 6, "900 900")]
    texts = {1: "12 and 12", 2: None, 3: "id=123;77é12", 4: "77", 5: "x"}
    new = [(9, 6, "n12.jpg", "77", None, [], T0), (10, 14, "77", "77", None, [], T0), (11, 6, "7", "7", None, None, T0)]
    got = {r.id: (r.hits, r.keep) for r in ingest.photo_id_mentions(photo, table_df(spark, "wiki_page", [(i, n, t, False, 1, T0) for i, n, t in pages]), table_df(
        spark, "page_text", [(i, t, None) for i, t in texts.items()]), table_df(spark, "new_page", new)).collect()}
    files = {i: t + " " + (texts[i] or "") for i, n, t in pages if n == 6} | {9: "n12.jpg 77", 11: "7 7"}
    hits = {i: sum(i in re.findall("[0-9]+", t) for t in files.values()) for i in ids}
    assert got == {i: (n, n == 0) for i, n in hits.items()}


def reach_themselves(edges):
    after = {}
    for a, b in edges:
        after.setdefault(a, set()).add(b)
    found = set()
    for start in after:
        seen, todo = set(), [start]
        while todo:
            for b in after.get(todo.pop(), set()) - seen:
                seen.add(b)
                todo.append(b)
        if start in seen:
            found.add(start)
    return found


def test_cycles_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    ring = [(f"r{k:02}", f"r{(k * 7 + 7) % 91 // 7:02}") for k in range(13)]
    random = [(f"n{a}", f"n{b}") for a, b in rng.integers(0, 60, (75, 2))]
    edges = [*ring, ("r03", "out"), ("in", "r05"), ("self", "self"), ("in", "self"), *random, ("r01", "r02")]
    found = tree.cycle_members(spark.createDataFrame(edges, "source string, target string"))
    assert sorted(r.node for r in found.collect()) == sorted(reach_themselves(edges))
    assert tree.cycle_members(spark.createDataFrame([("a", "b"), ("b", "c")], "source string, target string")).count() == 0


def test_category_tree_issues(spark):
    pages = [(1, 14, "A"), (2, 14, "B"), (3, 14, "C"), (4, 6, "f.jpg"), (5, 14, "Old")]
    links = [(1, "B"), (3, "A"), (4, "Gone"), (4, "Old"), (99, "Gone"), (5, "Soft")]
    new = [(6, 14, "Soft", "{{category redirect|A}}", None, ["Soft", None], T0), (7, 14, "D", None, None, ["A"], T0), (2 + 6, 14, "E", None, None, None, T0)]
    got = tree.category_tree_issues(table_df(spark, "wiki_page", [(i, n, t, False, 1, T0) for i, n, t in pages]), table_df(spark, "page_text", [(5, "x", "A"), (1, None, None)]),
                                    table_df(spark, "categorylinks", [*((f, t, "file", T0) for f, t in links), (2, "A", "subcat", T0)]), table_df(spark, "new_page", new))
    assert sorted(tuple(r) for r in got.collect()) == [("cycle", "A", 1), ("cycle", "B", 2), ("cycle", "Soft", 6), ("no_page", "Gone", 4),
                                                       ("redirect", "Old", 4), ("redirect", "Soft", 5), ("redirect", "Soft", 6)]


def test_a_page_without_entries_ends_the_new_ones(spark):
    pages = spark.createDataFrame([(2020, p) for p in (1, 2, 3)], "year int, page int")
    entries = spark.createDataFrame([("a", 1, 2020, 1, "s1"), ("c", 1, 2020, 3, "s3")], "url string, position int, year int, page int, self_link string")
    marked = entries.select("url", "position", F.lit(True).alias("is_new"))
    assert [r.self_link for r in feed.feed_frontier(pages, entries, marked).collect()] == ["s1"]


def test_the_earliest_fetch_names_a_file_in_any_order_of_arrival(spark, tmp_path):
    page = ('<feed xmlns="http://www.w3.org/2005/Atom"><entry><title>Order</title><link rel="self" href="http://x.example/id/hsi/2020/1"/>'
            '<link title="PDF" href="http://x.example/{}.pdf"/></entry></feed>')
    fetches = [("u", "feed", 1, page.format(k), T0 + dt.timedelta(days=k)) for k in range(4)]
    links = []
    for name, arrivals in (("one", [fetches]), ("late", [fetches[2:], fetches[:1], fetches[1:2]])):
        source, out, progress = (str(tmp_path / f"{name}-{x}") for x in ("in", "out", "progress"))
        for rows in arrivals:
            spark.createDataFrame(rows, SCHEMAS["payload"]).coalesce(1).write.mode("append").parquet(f"{source}/payload.parquet")
            found = streams.ingest_feed(spark, source, table_df(spark, "wiki_page", []), out, progress)
        links.append([r.href for r in streams.first_sightings(found).collect()])
    assert links == [["http://x.example/0.pdf"]] * 2
