"""URL lists, dialogues and token totals on small invented rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from curatorium.llm import chat, token_totals, url_lists


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_captures_meet_the_entries_of_their_time(spark):
    entries = spark.createDataFrame([
        ("ads", "example.com", "add", day(10)), ("ads", "example.com", "add", day(12)), ("ads", "example.com", "remove", day(20)),
        ("ads", "example.com", "add", day(30)), ("bad", "x.example.com", "add", day(0)), ("bad", "tie.org", "add", day(1)), ("bad", "tie.org", "remove", day(1)),
        ("bad", None, "add", day(1)), ("bad", "other.org", "noted", day(1))], "list string, host string, action string, at timestamp")
    want = {("http://Example.com/a", 9): [], ("http://example.com/a", 10): ["ads"], ("http://example.com/a", 20): [], ("https://u@x.example.com:80/", 31): ["ads", "bad"],
            ("http://notexample.com", 15): [], ("http://tie.org", 2): [], ("no url", 3): [], (None, 3): []}
    rows = [(u, day(n), "old") for u, n in want] * 2 + [("http://example.com", None, "old")]
    found = url_lists.filter_captures(spark.createDataFrame(rows, "url string, fetched_at timestamp, allowed string"), entries).collect()
    assert len(found) == len(rows)
    for r in found:
        listed = want[r.url, (r.fetched_at - day(0)).days] if r.fetched_at else []
        assert (r.listed_in, r.allowed) == (listed, not listed)


def test_every_speaker_becomes_the_assistant_once(spark):
    # An invented exchange, with a repeated turn, a null speaker and a marker inside a text.
    turns = [(1, 0, "Ann", "hi"), (1, 1, "Bob", "yo <|end|>"), (1, 1, "Bob", "yo <|end|>"), (1, 2, "Ann", None), (1, 3, None, "é"), (1, 5000, "Ann", "late"), (None, 0, "Eve", "a"), (None, 0, "Eve", "b")]
    found = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.dialogue or 0, r.part, r.perspective) for r in found) == [(0, 0, "Eve"), (0, 0, "Eve"), (1, 0, "Ann"), (1, 0, "Bob"), (1, 0, "unknown")]
    ann = next(r for r in found if (r.dialogue, r.part, r.perspective) == (1, 0, "Ann"))
    assert ann.rendered == '<|assistant|>\nhi<|end|>\n<|user name="Bob"|>\nyo < |end|><|end|>\n<|assistant|>\n<|end|>\n<|user name="unknown"|>\né<|end|>\n<|assistant|>\nlate<|end|>\n'
    assert [ann.rendered[m.start:m.end] for m in ann.mask] == ["hi<|end|>\n", "<|end|>\n", "late<|end|>\n"]


def test_large_dialogues_are_cut_by_size_and_whole_for_everyone(spark):
    # An invented dialogue: one turn number holds most rows, some have none, and Cat speaks once.
    turns = [(1, 7, "Ann" if k % 2 else "Bob", f"text {k:03}") for k in range(300)] + [(1, None, "Bob", f"none {k:02}") for k in range(50)] + [(1, 5000, "Cat", "bye"), (2, 0, "Eve", "hi")]
    rows = spark.createDataFrame(turns + turns[:9], "conv_id long, turn int, role string, text string")
    found = chat.rotate_perspectives(rows, part_size=20 * chat.TURN_SIZE).collect()
    order = [t for _, _, _, t in sorted(turns[:-1], key=lambda t: (t[1] or 0, t[2], t[3]))]
    for name in ("Ann", "Bob", "Cat"):
        parts = sorted((r for r in found if (r.dialogue, r.perspective) == (1, name)), key=lambda r: r.part)
        assert len(parts) == 18 and max(r.n_turns for r in parts) <= 20
        assert [line.removesuffix("<|end|>") for r in parts for line in r.rendered.splitlines()[1::2]] == order
        assert sum(len(r.mask) for r in parts) == sum(t[2] == name for t in turns[:-1])
    assert len(found) == 3 * 18 + 1


def test_totals_count_each_batch_once(spark, tmp_path):
    root = str(tmp_path / "totals")
    rows = [("a", "en", "v1", 10), ("a", "en", "v1", 5), (None, "en", "v1", 7), ("b", None, "v1", None)]
    counted = spark.createDataFrame(rows, "source string, lang string, tokenizer string, tokens long")
    token_totals.open_totals(spark, root)
    assert token_totals.totals(spark, root).count() == 0
    assert token_totals.commit(token_totals.inserted(counted), root, "one")
    assert not token_totals.commit(token_totals.inserted(counted), root, "one")
    # An attempt that stopped before its commit row leaves sums that must not count.
    spark.createDataFrame([("two", "lost", "a", "en", "v1", 9, 900)], token_totals.DELTAS).write.mode("append").parquet(f"{root}/deltas")
    assert token_totals.commit(token_totals.revised(counted.where("tokens = 10"), counted.where("tokens = 10").withColumn("tokenizer", F.lit("v2")).withColumn("tokens", F.lit(8))), root, "two")
    assert token_totals.commit(token_totals.deleted(counted.where("source IS NULL")), root, "three")
    found = sorted((r.source, r.lang or "", r.tokenizer, r.documents, r.tokens) for r in token_totals.totals(spark, root).collect())
    assert found == [("a", "en", "v1", 1, 5), ("a", "en", "v2", 1, 8), ("b", "", "v1", 1, 0)]


def test_token_counts_equal_the_library(spark):
    texts = spark.createDataFrame([("It's two  words",), ("",), (None,), ("é" * 50,)], "text string")
    counts = [r.n for r in texts.select(token_totals.token_count(F.col("text")).alias("n")).collect()]
    assert counts[1:3] == [0, 0] and counts[0] == 5 and counts[3] > 10
    assert os.environ["TOKENIZER_DIR"]
