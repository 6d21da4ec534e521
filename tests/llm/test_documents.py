"""Document operators against plain readings of small invented texts, with odd rows among them."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curatorium.llm import bitmap, bpe, jaccard, quality, rules, secrets, sharding, templates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, kept string, secrets string"
BASE = [f"word{k % 37} and{k % 11} more{k}" for k in range(60)]


def changed(k):
    return " ".join("other" if i == k else w for i, w in enumerate(BASE))


# All texts are made up for the test, the credentials in them too.
TEXTS = [" ".join(BASE), changed(5), changed(30), " ".join(BASE[:30]), " ".join(BASE).upper(), None, "", " \t\n", "two words", "TWO  words",
         "a b a b a b a b a b a b a b\na b a b\n\na b a b", "password: hunter22, token=abc secret='zzzzzz' AKIA" + "Q7" * 9, "é日 " * 12 + "0123456789abcdef" * 2,
         "long " * 30000, "<|endoftext|> it's  done<|endoftext|>\n\n x", "aaaaaaaaaaa ||||||||| ......."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", "a", len(t or ""), "x", "y", "z") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, TEXTS[0], None, None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}


def test_near_duplicates_equal_all_pairs(docs, empty):
    sets, group = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for a, b in combinations(range(len(TEXTS)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = jaccard.near_duplicates(docs).collect()
    assert len(found) == len(TEXTS) + 2
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id or 0]), group[r.doc_id or 0]) for r in found)
    kept = jaccard.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert jaccard.near_duplicates(empty).count() == 0


def test_only_texts_of_possible_links_are_gathered(spark, monkeypatch):
    rng = random.Random(5)
    passage = [f"p{k}" for k in range(12)]
    texts = [" ".join([*passage, *(f"w{rng.randrange(10**6)}" for _ in range(80))]) for _ in range(9)]
    texts.append(texts[0] + " and more")
    gathered = []

    def noted(df, name, write=jaccard.written):
        table = write(df, name)
        if name == "met-texts":
            gathered.extend(r.text for r in table.collect())
        return table

    monkeypatch.setattr(jaccard, "written", noted)
    found = jaccard.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k % 9 for k in range(10)}
    assert sorted(gathered) == sorted([texts[0], texts[9]])


def test_distinct_documents_with_repeated_and_missing_ids(spark):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(1, long), (1, long), (1, long + " x"), (2, long + " y"), (3, "three four"), (4, ""), (4, " "), (4, ""), (None, "five six"), (None, long), (5, None),
            (6, "three four")]
    kept = jaccard.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = Counter((r.doc_id, r.text) for r in kept)
    first = [k for k in found if k[0] == 1]
    assert len(first) == 1 and first[0][1].startswith(long)
    assert found == Counter([first[0], (3, "three four"), (4, ""), (4, " "), (None, "five six"), (5, None)])


def test_counters_come_to_the_driver_in_one_job(spark):
    texts = spark.createDataFrame([(TEXTS[0],)], "text string")
    spark.sparkContext.setJobGroup("levels", "crowding levels")
    try:
        levels = jaccard.crowding_levels(texts, 5)
    finally:
        spark.sparkContext.setJobGroup("other", "")
    assert levels.any()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("levels")) <= 2  # with the one that shuffles


def test_shards_have_exact_sizes_and_keep_every_row(docs, empty):
    found = sharding.shuffle_into_shards(docs, shards=4, rows_per_block=2).collect()
    assert Counter(r.text for r in found) == Counter([*TEXTS, TEXTS[0], TEXTS[0]])
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(4)]
    assert [len(s) for s in slots] == [5, 5, 4, 4] and all(s == list(range(len(s))) for s in slots)
    assert sharding.shuffle_into_shards(empty).count() == 0


def test_communication_matrix_has_its_margins():
    rows, blocks = np.array([5, 0, 7, 11]), np.array([6, 6, 11])
    matrix = np.array([sharding.sent(rows, blocks, k, seed=3) for k in range(4)])
    assert (matrix.sum(1) == rows).all() and (matrix.sum(0) == blocks).all()
    huge = sharding.draw(np.random.default_rng(1), np.array([2 * 10**9, 10**9]), 10**9)
    assert huge.sum() == 10**9 and abs(huge[0] - 2 / 3 * 10**9) < 10**6


def test_draws_follow_the_exact_law():
    rng, n = np.random.default_rng(7), 40_000
    for good, bad, take in ((6, 9, 7), (3, 40, 20), (30, 20, 45)):
        found = Counter(sharding.hypergeometric(rng, *(np.full(n, v) for v in (good, bad, take))).tolist())
        law = {k: comb(good, k) * comb(bad, take - k) / comb(good + bad, take) for k in range(max(0, take - bad), min(good, take) + 1)}
        assert found.keys() <= law.keys()
        assert all(abs(found[k] - n * p) < 5 * (n * p * (1 - p)) ** 0.5 + 1 for k, p in law.items())
        assert np.allclose([float(sharding.log_chance(*(np.array([v]) for v in (k, good, bad, take)))[0]) for k in law], np.log([*law.values()]))
    huge = sharding.hypergeometric(rng, *(np.full(n, v * 10**11) for v in (4, 6, 5)))
    spread = (5e11 * 0.4 * 0.6 * 0.5) ** 0.5
    assert abs(huge.mean() - 2e11) < 5 * spread / n**0.5 and abs(huge.std() / spread - 1) < 0.02


def test_rule_counts_equal_a_plain_reading(docs, empty):
    for r in rules.measure(docs).collect():
        w, text = words(r.text), r.text or ""
        lines = [x for x in text.split("\n") if words(x)]
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        inside = {j for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert [r[c] for c in rules.COUNTS] == [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)]
        assert r.base_failed == (len(w) < 10 or 100 * len(inside) > 20 * len(w))
    assert rules.measure(empty).count() == 0


def test_cutoffs_need_enough_evidence(spark):
    rows = [(s, 100, 500, 0 if k % 800 else 60, 0, 0) for s, n in (("many", 4000), ("few", 40)) for k in range(n)]
    good = spark.createDataFrame(rows, "lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    cutoffs = rules.certified_cutoffs(good, "lang")
    found = {(r.stratum, r.measure): r.cutoff for r in cutoffs.collect()}
    assert {s for s, _ in found} == {"many"}
    assert 0 <= found["many", "symbols"] < 0.12  # five of 4,000 good texts have more: surely under half a percent
    odd = [("many", 100, 500, 300, 0, 0), ("few", 100, 500, 300, 0, 0), (None, 100, 500, 300, 0, 0), ("many", 100, 500, 0, 0, 0)]
    judged = rules.judge(spark.createDataFrame(odd, good.schema).withColumn("base_failed", F.lit(False)), cutoffs, "lang")
    assert sorted((r.lang or "", r.n_symbols, r.kept) for r in judged.collect()) == [("", 300, True), ("few", 300, True), ("many", 0, True), ("many", 300, False)]


def test_known_secrets_equal_a_plain_scan(docs, empty):
    assign = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for r in secrets.find_secrets(docs, np.zeros(secrets.LETTERS**2)).select("text", "secrets", secrets.redact(F.col("text"), F.col("secrets")).alias("clean")).collect():
        text = r.text or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [tuple(s) for s in r.secrets] == sorted(want)
        assert (r.clean == r.text) == (not want) and "hunter22" not in (r.clean or "")
    assert secrets.find_secrets(empty, np.zeros(secrets.LETTERS**2)).count() == 0


def test_texts_with_very_many_secrets(spark):
    # Made-up strings: 100,000 long hexadecimal ones, and a random word that runs on after a known secret.
    text = "".join(f"{k:032x}\n" for k in range(100_000)) + "é AKIA" + "Q7" * 9 + "/" + "x" * 40
    found = secrets.find_secrets(spark.createDataFrame([(text,)], "text string"), np.ones(secrets.LETTERS**2))
    spans, clean = found.select("secrets", secrets.redact(F.col("text"), F.col("secrets"))).first()
    key = 33 * 100_000 + 2
    assert [tuple(s) for s in spans] == [*((33 * k, 2, 33 * k + 32) for k in range(100_000)), (key, 1, key + 22), (key + 22, 3, key + 63)]
    assert clean == "[secret]\n" * 100_000 + "é [secret][secret]"


def test_markov_models_tell_random_strings_from_names(spark):
    rng = np.random.default_rng(5)
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
    noise = ["".join(rng.choice(letters, 32)) for _ in range(400)]
    names = ["".join(rng.choice(["get", "user", "account", "name", "list", "order", "item", "_", "total"], 7)) for _ in range(400)]
    ratios = secrets.train_ratio(spark.createDataFrame([*((x, True) for x in noise[:300]), *((x, False) for x in names[:300]), (None, True), ("", None)], "value string, secret boolean"))
    held_out = spark.createDataFrame([(f"see {x} here",) for x in noise[300:] + names[300:]], "text string")
    found = [len(r.secrets) for r in secrets.find_secrets(held_out, ratios).collect()]
    assert sum(found[:100]) >= 97 and sum(found[100:]) <= 3


def test_random_strings_are_found_without_known_secrets(spark):
    # Made-up identifiers and tokens; no text holds a pattern of a known secret.
    rng = np.random.default_rng(6)
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
    names = ["".join(rng.choice(["get", "user", "account", "name", "list", "order", "item", "_", "total", "/"], 9)) for _ in range(600)]
    rows = [(f"see {x} here",) for x in names] + [("see " + "".join(rng.choice(letters, 32)) + " here",) for _ in range(20)] + [("=" * 40,)]
    docs = spark.createDataFrame(rows, "text string")
    found = [len(r.secrets) for r in secrets.find_secrets(docs, secrets.train_ratio(secrets.labelled_strings(docs))).collect()]
    assert sum(found[600:620]) >= 19 and sum(found[:600]) + found[620] <= 3


def test_bitmap_holds_every_key_and_few_others(spark):
    hashes = spark.range(20_000).select("id", F.xxhash64("id").alias("h"))
    for bits in (bitmap.BITS, 4 * bitmap.BITS):
        table = bitmap.as_literal(bitmap.bitmap(hashes.where("id < 9000"), "h", bits))
        held = hashes.where(bitmap.holds(table, F.col("h"), bits))
        assert held.where("id < 9000").count() == 9000 and held.count() < 9100


def test_the_plan_mentions_the_items_bitmap_once(spark):
    items = spark.createDataFrame([(1, "how many apples are left in the old basket now"), (2, "name the largest river here")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "how many apples are left in the old basket now")], "doc_id long, text string")
    found = templates.contaminated(docs, items)
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 1)]
    assert len(found._jdf.queryExecution().analyzed().toString()) < bitmap.BITS  # written out once, the bitmap takes half of this


def test_templates_match_other_numbers_names_and_units(spark, empty):
    item = "A farmer named Peter sells 12 kg of apples for 30 dollars and 12 kg of pears, how much does he earn"
    good = "Intro here. A farmer named Maria sells 7.5 kg of apples for 99 euros and 7.5 kg of pears, how much does he earn? The end"
    bad = good.replace("and 7.5", "and 8")
    items = spark.createDataFrame([(1, item), (2, None), (3, "short one"), (4, "what is the capital")], "item_id long, text string")
    rows = [(1, item), (2, good), (3, bad), (4, None), (5, ""), (6, "nothing of the kind at all, just many plain words in a row"), (2, good), (7, "so what is the capital then")]
    found = templates.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.n_changed > 0) for r in found) == [(1, 1, False), (2, 1, True), (7, 4, False)]
    assert templates.contaminated(empty, items).count() == 0


def test_literal_copies_of_every_item_are_found(spark):
    # Invented items: mostly numbers, title case, under four words, and scripts without spaces.
    texts = ["What is 12 + 15 - 3 * 4 / 2 + 7 - 1 ?", "Who Wrote The Old Man And The Sea And When Was It Published", "Name three rivers.", "水的沸点是多少？", "日本の首都はどこですか"]
    items = spark.createDataFrame([*enumerate(texts), (9, "?!")], "item_id long, text string")
    rows = [*enumerate(texts), *((10 + k, f'Foo bar:"{t}"and more') for k, t in enumerate(texts)), (20, "前文" + texts[3] + "后文"), (21, "name four rivers ?!")]
    found = templates.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [*((k, k) for k in range(5)), *((10 + k, k) for k in range(5)), (20, 3)]
    assert all(r.share == 1 and r.n_changed == 0 for r in found)


def test_items_of_any_length_are_found_wherever_they_begin(spark):
    items = [(k, " ".join(f"{chr(96 + k)}{chr(97 + i)}x" for i in range(k))) for k in range(1, 11)]
    rows = [(100 * k + before, "other " * before + text + " other" * after) for k, text in items for before in range(9) for after in (0, 5)]
    found = templates.contaminated(spark.createDataFrame([*rows, (None, items[4][1]), (-1, None)], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    want = [(100 * k + before, k, before + 1, before + k) for k, _ in items for before in range(9) for _ in (0, 5)]
    got = [(r.doc_id, r.item_id, r.first_word, r.last_word) for r in found.collect() if r.share == 1]
    assert sorted(r for r in got if r[0]) == sorted(want) and [r for r in got if not r[0]] == [(None, 5, 1, 5)]


def test_only_windows_beside_a_shared_block_are_read(spark):
    size = templates._block(templates.WINDOW)
    assert all(2 * templates._block(k) - 1 <= k for k in range(1, templates.WINDOW + 1)) and size == 4
    known = templates._item_windows(spark.createDataFrame([(1, " ".join(f"word{k}" for k in range(9)))], "item_id long, text string"), "item_id", "text")
    assert {len(r.blocks) for r in known.collect()} == {size}


def test_names_that_open_sentences_and_case_may_change(spark):
    # Invented items and texts.
    items = [(1, "Tom has 5 apples. Anna has 3 pears. How many do they have?"), (2, "Explain why Peter left the old house near Straße 12 before 7 o'clock"), (3, "What is the capital")]
    rows = [(1, "Maria has 7 apples. Paul has 9 pears. How many do they have?"), (2, items[0][1].upper()), (3, items[1][1].upper()), (4, items[1][1].lower()),
            (5, "Paris is the capital"), (6, "Tom has 5 apples. Tom has 3 pears.")]
    found = templates.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.share, r.n_changed) for r in found) == [(1, 1, 1, 3), (2, 1, 1, 0), (3, 2, 1, 0), (4, 2, 1, 0)]


def test_encoding_equals_the_tokenizers_library(docs, empty):
    vocabulary = bpe.default_vocabulary()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert hashlib.sha256(r.token_ids).digest() == hashlib.sha256(np.array(ids, "<u4").tobytes()).digest()
        assert r.decoded == library.decode(ids, skip_special_tokens=False) == (r.text or "")
    assert bpe.encode(empty, vocabulary).count() == 0


def test_results_leave_a_task_slice_by_slice(monkeypatch):
    monkeypatch.setattr(bpe, "BATCH_BYTES", 10)
    encoder = bpe.Encoder(bpe.default_vocabulary())
    texts = ["two words here", None, "", "and some more of them", "end"]
    found = list(bpe.coded_slices(iter([pa.array(texts)]), encoder, decoded=True))
    assert [len(part) for part in found] == [1, 3, 1]
    assert [x["decoded"] for part in found for x in part.to_pylist()] == [t or "" for t in texts]


def test_ordinal_model_on_held_out_texts(spark, empty):
    rng = np.random.default_rng(3)
    plain = [f"w{k}" for k in range(300)]
    texts = [" ".join([*rng.choice(plain, 60), *rng.choice([f"mark{g}", f"sign{g}"], 2)]) for g in range(3) for _ in range(300)]
    rows = [(k, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "x"), (9999, None)], "doc_id long, text string").withColumn("kept", F.lit("old"))
    grades = spark.createDataFrame([*((k, k // 300) for k in range(900) if k % 3), (None, 1), (9999, 2), (1, None)], "doc_id long, grade int")
    scored = {r.doc_id: r for r in quality.grade(docs, quality.train(docs, grades, 3)).collect()}
    held_out = [k for k in range(900) if k % 3 == 0]
    assert np.mean([scored[k].kept == (k // 300 == 2) for k in held_out]) > 0.9
    assert scored[9999].expected_grade is not None and len(scored) == 902
    assert quality.grade(docs, quality.train(empty, grades, 3)).count() == 902
