"""Token alignment, scored-piece encoding and the filter audit against plain readings of small invented texts."""

import hashlib
import os
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from curatorium.llm import alignment, bpe, filters, prefix_bpe
from curatorium.llm.ranks import LONG_RUN, RankEncoder, read_ranks

SCHEMA = "doc_id long, text string, lang string, decoded string, token_ids string, n_best string"
TEXTS = [None, "", " ", "  a  b ", "\n\n\ta", "▁x ▁", "ﬁ Å é́ x\0y \U0001F600 　z", "<s>x</s><unk> <0x41><|endoftext|>", "a" * 3000, " " * 3000,
         " " * 33 + "x", "It's 1234,567 o'clock; the the the. 日本の首都 Zürich", "antidisestablishmentarianism Antidisestablishmentarianism"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", "x", "y", "z") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[11], (None, TEXTS[11], None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_piece_encoding_equals_the_library(docs, empty, library):
    found = prefix_bpe.encode(docs, prefix_bpe.default_pieces())
    assert sorted(found.columns) == sorted(docs.columns)
    rows = found.collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        ids = library.encode(r.text or "")
        assert r.token_ids == ids and r.decoded == library.decode(ids)
    assert prefix_bpe.encode(empty, prefix_bpe.default_pieces()).count() == 0


def test_random_strings_encode_like_the_library(library):
    rng = np.random.default_rng(4)
    encode = prefix_bpe.PrefixEncoder(prefix_bpe.default_pieces()).encode
    for letters in ("ea  t", "theringand ,.\n", "▁ 0aé日\U0001F600"):
        for size in rng.integers(1, 60, 300):
            text = "".join(rng.choice(list(letters), size))
            assert np.frombuffer(encode(text), "<i4").tolist() == library.encode(text)


def plain_alignment(text, library):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    characters = bpe.byte_characters()
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, library.encode(text)
    bytes_a = [bytes(characters[c] for c in tokenizer.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(library.id_to_piece, b)]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return [], [], []
    ends = [dict(zip(np.cumsum([len(x) for x in side]).tolist(), range(1, len(side) + 1))) for side in (bytes_a, bytes_b)]
    groups, i, j = [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        groups.append((a[i:ends[0][end]], b[j:ends[1][end]]))
        i, j = ends[0][end], ends[1][end]
    return a, b, groups


def test_alignment_and_link_scores_equal_a_plain_reading(docs, empty, library, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT", 30)  # some pairs are sent to all tasks, others shuffled
    args = read_ranks(), alignment.read_model()
    aligned = alignment.align(docs, *args).select("doc_id", "text", "alignment.*")
    scored = alignment.score_links(aligned).collect()
    plain = [plain_alignment(r.text or "", library) for r in scored]
    linked = [Counter((x, y) for us, vs in groups for x in us for y in vs) for _, _, groups in plain]
    count = Counter(pair for pairs in linked for pair in pairs)
    highest = {}
    for (x, _), n in count.items():
        highest[x] = max(n, highest.get(x, 0))
    for r, (a, b, groups), pairs in zip(scored, plain, linked):
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), pairs.total())
        assert r.groups == ";".join(",".join(map(str, us)) + "|" + ",".join(map(str, vs)) for us, vs in groups)
        assert r.count_sum == sum(n * count[p] for p, n in pairs.items())
        assert r.n_best == sum(n for p, n in pairs.items() if count[p] == highest[p[0]])
    assert alignment.score_links(alignment.align(empty, *args).select("doc_id", "alignment.*")).count() == 0


def test_groups_of_random_ends():
    rng = np.random.default_rng(8)
    for _ in range(500):
        a, b = (sorted({*rng.choice(60, rng.integers(0, 50)).tolist(), 60}) for _ in range(2))
        common, want, i, j = sorted({*a} & {*b}), [], 0, 0
        for end in common:
            k, m = a.index(end) + 1, b.index(end) + 1
            want += [(i, k, j, m)] if (k - i, m - j) != (1, 1) else []
            i, j = k, m
        assert [*alignment.irregular_groups(a, b)] == want


def test_groups_after_long_regular_stretches():
    for n in (1, 15, 16, 17, 100, 1000):
        a = [*range(1, n + 1), n + 3, *range(n + 4, 2 * n + 4)]
        b = [*range(1, n + 1), n + 2, n + 3, *range(n + 4, 2 * n + 4)]
        assert [*alignment.irregular_groups(a, b)] == [(n, n + 1, n, n + 2)]


def test_large_groups_link_all_their_tokens():
    for n in (3, alignment.SMALL + 1):  # tokens 5 and 6 take turns within one group, then 7 stands alone
        x = alignment.Aligned(np.array([5, 6] * n + [7]), np.array([1, 2]), np.array([0, 2 * n]), np.array([0, 1]))
        pairs, times = alignment.links(x)
        assert [(p >> 32, p & 0xFFFFFFFF, t) for p, t in zip(pairs.tolist(), times.tolist())] == [(5, 1, n), (6, 1, n), (7, 2, 1)]


def test_shapley_weights_are_the_mean_over_all_orders():
    worth = [Fraction(x) for x in np.random.default_rng(2).integers(0, 99, 16)]
    worth[0] = Fraction(0)
    means = [Fraction(0)] * 4
    for order in permutations(range(4)):
        mask = 0
        for i in order:
            means[i] += (worth[mask | 1 << i] - worth[mask]) / 24
            mask |= 1 << i
    assert [sum(w * x for w, x in zip(row, worth)) for row in filters.shapley_weights(4)] == means


def test_filter_audit_equals_running_every_order(spark, empty):
    rng = np.random.default_rng(6)
    long = " ".join(f"w{k}" for k in range(220))
    pool = [None, "", "a b", long, long + " #", long + " ABCDEFGHIJ" * 9, "x " * 300, "x " * 300 + "|", "X" * 50, "\n", long + "\x85y"]
    rows = [(int(k), pool[rng.integers(len(pool))], ["en", "de", None, ""][rng.integers(4)], "a", "b", "c") for k in rng.permutation(150)]
    rows += [(None, long, "en", "a", "b", "c"), (None, long, "en", "a", "b", "c"), rows[0]]
    labels = [(k, int(rng.integers(2)), int(rng.integers(2))) for k in range(0, 150, 2)] + [(None, 1, 1), (1, None, None)]
    found = filters.audit(filters.failed_rows(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), "lang"))

    def failed(row):
        text = row[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = any(r[0] is not None and row[0] is not None and r[0] < row[0] and (r[1] or "") == text for r in rows)
        return {f for f, bad in zip("ABCDE", (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                                              bool(re.search(r"[#$%&*|]", text)), copy)) if bad}

    good, toxic = {k for k, q, _ in labels if q and k is not None}, {k for k, _, t in labels if t and k is not None}
    want, shares = {}, Counter()
    for part in ("en", "de", ""):
        own = [(r[0], failed(r)) for r in rows if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [x for x in left if f in x[1]], [x for x in left if f not in x[1]]
                shares[part, f] += len(gone)
                fails = [x for x in own if f in x[1]]
                want[part, order, step] = [len(left), len(gone), len(fails) - len(gone), sum(x[1] == {f} for x in fails), sum(x[0] in good for x in gone), sum(x[0] in toxic for x in gone)]
    got = {(r.part, r.filter_order, r.step): r for r in found.collect()}
    assert got.keys() == want.keys()
    assert all([*r[3:9]] == want[k] and r.shapley == shares[k[0], k[1][k[2] - 1]] for k, r in got.items())
    assert filters.audit(filters.failed_rows(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int"), "lang")).count() == 0


def test_very_long_white_space_is_counted_exactly():
    encode, spaces = RankEncoder(read_ranks()).encode, " " * 1_200_000
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("a b" + " \n" * LONG_RUN + "c d", " " * (LONG_RUN + 5), "\n" * LONG_RUN + "x" + "\u3000 " * LONG_RUN + "\ty"):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
    assert encode("one" + spaces + "two") == [*encode("one"), *[encode(" ")[0]] * (len(spaces) - 1), *encode(" two")]
