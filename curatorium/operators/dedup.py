"""Exact and near duplicate detection over perceptual hashes and content digests.

Hashes are 64-bit values stored as signed longs. Near-duplicate search never compares all
pairs: each hash is keyed by masked bit blocks and only hashes sharing a key are compared,
many at once with NumPy.

Exact search (``near_duplicate_pairs``) uses the pigeonhole principle: split the 64 bits into
m blocks; two hashes within distance t differ in at most t blocks, so they agree on at least
m - t of them, and keying on every choice of m - t blocks misses no pair (Manku, Jain and
Das Sarma, WWW 2007). Wide tolerances (``approx_near_duplicate_pairs``) use bit-sampling LSH:
L random masks of k bits each; a pair at distance d shares a key with probability
1 - (1 - (1 - d/64)^k)^L.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import extension, hamming, hash_hex, underscored, unsigned_order
from ..sources.catalog import NS_FILE

# Extensions whose files are hashed: the extension must contain one of these, any case.
HASHABLE_EXTENSIONS = "jpg|jpeg|tif|png|gif"
# Marker found in the text of derivative works, and the gallery tag.
DERIVATIVE_MARKERS = ("{{Derivative versions", "<gallery")
# Marks the comments of edits that tag duplicates.
DUPLICATE_MARKER = "dup-hash-tag"
CHECK_CATEGORIES = ("[[Category:Files_needing_duplicate_check]]", "[[Category:Files needing duplicate check]]")


def eligible_images(image: DataFrame, hash_col: str = "img_phash") -> DataFrame:
    """Image rows with a hash and a hashable extension."""
    return image.where(F.col(hash_col).isNotNull()
                       & F.lower(extension("img_name")).rlike(HASHABLE_EXTENSIONS))


def duplicate_groups(image: DataFrame, hash_col: str = "img_phash") -> DataFrame:
    """``(phash, hash_hex, n_files, titles)`` for hashes held by two or more eligible files."""
    return (eligible_images(image, hash_col)
            .groupBy(F.col(hash_col).alias("phash"))
            .agg(F.count_distinct("img_name").alias("n_files"), F.sort_array(F.collect_set("img_name")).alias("titles"))
            .where(F.col("n_files") >= 2)
            .select("phash", hash_hex("phash").alias("hash_hex"), "n_files", "titles"))


def sha1_duplicate_groups(image: DataFrame) -> DataFrame:
    """``(sha1, n_files, titles, keep)``: files with identical content; the first title stands for the group."""
    return (image.groupBy(F.lower("img_sha1").alias("sha1"))
            .agg(F.count_distinct("img_name").alias("n_files"), F.sort_array(F.collect_set("img_name")).alias("titles"))
            .where(F.col("n_files") >= 2)
            .select("sha1", "n_files", "titles", F.col("titles")[0].alias("keep")))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def pigeonhole_masks(tolerance: int, blocks: int | None = None, bits: int = 64) -> list[int]:
    """Masks covering every choice of (blocks - tolerance) of ``blocks`` contiguous bit blocks."""
    m = blocks or tolerance + 2
    if m <= tolerance:
        raise ValueError("need more blocks than the tolerance")
    edges = [round(i * bits / m) for i in range(m + 1)]
    block_masks = [((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in range(m)]
    return [_signed(sum(c)) for c in itertools.combinations(block_masks, m - tolerance)]


def sampling_masks(tables: int, bits_per_table: int, seed: int = 17, bits: int = 64) -> list[int]:
    """``tables`` masks of ``bits_per_table`` randomly chosen bits, fixed by ``seed``."""
    rng = random.Random(seed)
    return [_signed(sum(1 << b for b in rng.sample(range(bits), bits_per_table))) for _ in range(tables)]


def distinct_hashes(image: DataFrame, hash_col: str = "img_phash") -> DataFrame:
    return eligible_images(image, hash_col).select(F.col(hash_col).alias("hash")).distinct()


CROWD = 256  # hashes that may share a key by chance
MAX_PENDING = 1 << 16  # pairs found before they are passed on


def _first_shared(a: np.ndarray, b: np.ndarray, table: np.ndarray, masks: np.ndarray) -> pa.RecordBatch:
    """The pairs that share no key of an earlier table, so that each is reported once."""
    differing = a ^ b
    new = np.ones(len(a), dtype=bool)
    for t in range(int(table.max(initial=0))):
        new &= (table <= t) | ((differing & masks[t]) != 0)
    a, b = a[new], b[new]
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b).view(np.int64)), pa.array(np.maximum(a, b).view(np.int64)),
                                       pa.array(np.bitwise_count(a ^ b).astype(np.int32))], names=["hash_a", "hash_b", "distance"])


def _pairs_in_buckets(bucket: np.ndarray, hashes: np.ndarray, masks: np.ndarray, tolerance: int) -> Iterator[pa.RecordBatch]:
    """Pairs within ``tolerance`` among rows whose ``bucket`` (table and key) is the same; equal buckets are adjacent.

    Row i meets row i + 1, i + 2 and so on to the end of its bucket, each step for all rows at once.
    Buckets of similar size are taken together, so that few rows are looked at after their bucket has ended.
    """
    starts = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]).any(axis=1)])
    sizes = np.diff(np.r_[starts, len(bucket)])
    rows_in_bucket, number = np.repeat(sizes, sizes), np.repeat(np.arange(len(starts)), sizes)
    size_class = np.where(rows_in_bucket > 1, np.frexp(rows_in_bucket)[1], 0)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for c in np.unique(size_class[size_class > 0]):
        member = size_class == c
        group, table, value = number[member], bucket[member, 0], hashes[member]
        for step in range(1, rows_in_bucket[member].max()):
            near = np.flatnonzero(np.bitwise_count(value[step:] ^ value[:-step]) <= tolerance)
            near = near[group[near] == group[near + step]]
            if len(near):
                found.append((value[near], value[near + step], table[near]))
                if sum(len(f[0]) for f in found) >= MAX_PENDING or len(found) >= 256:
                    yield _first_shared(*map(np.concatenate, zip(*found)), masks)
                    found = []
    if found:
        yield _first_shared(*map(np.concatenate, zip(*found)), masks)


def masked_pairs(hashes: DataFrame, masks: list[int], tolerance: int) -> DataFrame:
    """``(hash_a, hash_b, distance)`` for distinct ``hashes`` that share a masked key and lie within tolerance.

    Hashes are shuffled once, so that those with a key in common are next to each other, and compared there.
    """
    keyed = (hashes.where(F.col("hash").isNotNull()).select("hash", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("t", "mask"))
             .select("t", F.col("hash").bitwiseAND(F.col("mask")).alias("key"), "hash"))
    unsigned = np.array(masks, dtype=np.int64).view(np.uint64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []  # the last bucket so far, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = np.column_stack([batch.column(i).to_numpy().astype(np.int64) for i in (0, 1)])
            values = batch.column(2).to_numpy().view(np.uint64)
            others = np.flatnonzero((bucket != bucket[-1]).any(axis=1))
            end = others[-1] + 1 if len(others) else 0
            if waiting and (end or (waiting[-1][0][-1] != bucket[0]).any()):
                ended = [*waiting, (bucket[:end], values[:end])]
                yield from _pairs_in_buckets(np.concatenate([b for b, _ in ended]), np.concatenate([v for _, v in ended]), unsigned, tolerance)
                waiting = []
            elif end:
                yield from _pairs_in_buckets(bucket[:end], values[:end], unsigned, tolerance)
            waiting.append((bucket[end:], values[end:]))
        if waiting:
            yield from _pairs_in_buckets(np.concatenate([b for b, _ in waiting]), np.concatenate([v for _, v in waiting]), unsigned, tolerance)

    return keyed.repartition("t", "key").sortWithinPartitions("t", "key").mapInArrow(compare, "hash_a long, hash_b long, distance int")


def choose_blocks(n_hashes: int, tolerance: int, crowd: int = 4, bits: int = 64) -> int:
    """The fewest bit blocks whose keys are shared by about ``crowd`` of ``n_hashes`` even hashes or fewer.

    More blocks give longer keys, so fewer hashes meet by chance, but also more keys for each hash.
    """
    blocks = tolerance + 1
    while n_hashes >> (bits * (blocks - tolerance) // blocks) > crowd and blocks < bits:
        blocks += 1
    return blocks


def near_duplicate_pairs(hashes: DataFrame, tolerance: int = 6, blocks: int | None = None) -> DataFrame:
    """Every unordered pair of distinct hashes within ``tolerance`` bits: equal to an all-pairs scan.

    Any number of ``blocks`` above the tolerance gives the same pairs; by default it follows from the
    number of hashes. A comparison costs far less than a key that is shuffled and sorted, so some
    hundreds of hashes may share a key.
    """
    if blocks is None:
        blocks = choose_blocks(hashes.agg(F.approx_count_distinct("hash")).first()[0], tolerance, CROWD)
    return masked_pairs(hashes.select("hash").distinct(), pigeonhole_masks(tolerance, blocks), tolerance)


def approx_near_duplicate_pairs(hashes: DataFrame, tolerance: int = 12, tables: int = 64, bits_per_table: int = 14,
                                seed: int = 17) -> DataFrame:
    """Pairs within a wide ``tolerance``, found by bit-sampling LSH; every reported pair is exact."""
    return masked_pairs(hashes.select("hash").distinct(), sampling_masks(tables, bits_per_table, seed), tolerance)


def near_duplicate_sets(pairs: DataFrame, image: DataFrame, hash_col: str = "img_phash") -> DataFrame:
    """``(hash, seed, distance, title, seed_title)``: each hash under its smallest partner below it.

    Not transitive: every hash looks only at its own partners, so it is one aggregation.
    """
    seeds = (pairs.groupBy(F.col("hash_b").alias("hash"))
             .agg(F.min(F.struct(unsigned_order("hash_a").alias("u"), F.col("hash_a").alias("seed"),
                                 F.col("distance"))).alias("s"))
             .select("hash", "s.seed", "s.distance"))
    titles = eligible_images(image, hash_col).groupBy(F.col(hash_col).alias("h")).agg(F.min("img_name").alias("t"))
    return (seeds.join(titles.select(F.col("h").alias("hash"), F.col("t").alias("title")), "hash")
            .join(titles.select(F.col("h").alias("seed"), F.col("t").alias("seed_title")), "seed")
            .select("hash", "seed", "distance", "title", "seed_title"))


def search_files(wiki_page: DataFrame, image: DataFrame, terms: list[str] | None = None, mime: str | None = None,
                 min_width: int | None = None) -> DataFrame:
    """``(page_id, page_title, img_width)`` for files meeting every given condition.

    A term matches a whole title token (a maximal run of Unicode letters or digits) ignoring case.
    """
    pages = wiki_page.where(F.col("page_namespace") == NS_FILE).select("page_id", "page_title")
    if terms:
        tokens = F.split(F.lower("page_title"), r"[^\p{L}\p{Nd}]+")
        for term in terms:
            pages = pages.where(F.array_contains(tokens, term.lower()))
    img = image.select(F.col("img_name").alias("page_title"), "img_width", "img_mime")
    if mime:
        img = img.where(F.lower("img_mime") == mime.lower())
    if min_width is not None:
        img = img.where(F.col("img_width") >= min_width)
    return pages.join(img, "page_title").select("page_id", "page_title", "img_width")


# Block key: six digits, a dash and a service letter, at the start of a file title.
BLOCK_KEY = r"(\d{6}-[A-Z])"
JPEG_TITLE = r"(?i)\.(jpg|jpeg)$"


def block_membership(wiki_page: DataFrame, page_text: DataFrame, licence_marker: str = "PD-Gov") -> DataFrame:
    """``(block_key, page_id, page_title)`` plus seed keys with status, for every seed block.

    Seeds are JPEG titles starting with a key; a block is every JPEG whose title contains the
    key and whose text contains the licence marker. Keys in titles never overlap, so
    extracting every key from a title and equi-joining is the same as a containment test.
    """
    jpeg = wiki_page.where((F.col("page_namespace") == NS_FILE) & F.col("page_title").rlike(JPEG_TITLE)) \
        .select("page_id", "page_title")
    seeds = (jpeg.select(F.regexp_extract("page_title", "^" + BLOCK_KEY + "-", 1).alias("block_key"))
             .where(F.col("block_key") != "").distinct())
    licensed = jpeg.join(page_text.where(F.col("text").contains(licence_marker)).select("page_id"), "page_id")
    members = (licensed.select("page_id", "page_title",
                               F.explode(F.array_distinct(F.regexp_extract_all("page_title", F.lit(BLOCK_KEY), 1)))
                               .alias("block_key"))
               .join(seeds, "block_key", "left_semi"))
    return seeds, members


def candidate_blocks(wiki_page: DataFrame, page_text: DataFrame, min_files: int = 2,
                     max_files: int = 9900) -> DataFrame:
    """``(block_key, n_files, status)``: every seed key, marked too small, too large or ok."""
    seeds, members = block_membership(wiki_page, page_text)
    counts = members.groupBy("block_key").agg(F.count_distinct("page_id").alias("n_files"))
    n = F.coalesce(F.col("n_files"), F.lit(0).cast("long"))
    return (seeds.join(counts, "block_key", "left")
            .select("block_key", n.alias("n_files"),
                    F.when(n < min_files, "too_small").when(n > max_files, "too_large").otherwise("ok").alias("status")))


def dual_hash_groups(wiki_page: DataFrame, page_text: DataFrame, image: DataFrame, min_files: int = 2,
                     max_files: int | None = None) -> DataFrame:
    """``(block_key, page_title, kind, hash_hex)``: within usable blocks, pHash groups first, then dHash.

    Titles are counted per block and hash before they are joined back, so no row carries its
    group; files without a hash take no part. ``max_files`` leaves out larger blocks.
    """
    blocks = candidate_blocks(wiki_page, page_text, min_files, max_files or 2**62).where(F.col("status") == "ok")
    _, members = block_membership(wiki_page, page_text)
    hashed = (members.join(blocks.select("block_key"), "block_key")
              .join(image.select(F.col("img_name").alias("page_title"), "img_phash", "img_dhash"), "page_title"))

    def shared(column: str, name: str) -> DataFrame:
        return (hashed.where(F.col(column).isNotNull()).groupBy("block_key", column)
                .agg(F.count_distinct("page_title").alias("_n")).where("_n >= 2").select("block_key", column, F.lit(True).alias(name)))

    sized = (hashed.join(shared("img_phash", "_p"), ["block_key", "img_phash"], "left")
             .join(shared("img_dhash", "_d"), ["block_key", "img_dhash"], "left"))
    kind = F.when(F.col("_p"), "phash").when(F.col("_d"), "dhash")
    value = F.when(F.col("_p"), F.col("img_phash")).otherwise(F.col("img_dhash"))
    return (sized.where(kind.isNotNull())
            .select("block_key", "page_title", kind.alias("kind"), hash_hex(value).alias("hash_hex")))


def _file_texts(wiki_page: DataFrame, page_text: DataFrame) -> DataFrame:
    return (wiki_page.where(F.col("page_namespace") == NS_FILE).select("page_id", "page_title")
            .join(page_text.select("page_id", "text"), "page_id", "left"))


def exclude_linked(groups: DataFrame, wiki_page: DataFrame, page_text: DataFrame,
                   markers=DERIVATIVE_MARKERS) -> DataFrame:
    """``(phash, page_title)``: group members whose page neither marks a derivative, holds a
    gallery, nor names another member of the same group.

    Names are found without comparing members pairwise: every member title ends with its own
    extension (text from its last '.'), so a mention of it in a text ends where that tail
    occurs. For each text, the substrings that end at a tail occurrence and have the length
    of some title in the group are cut out and equi-joined with the group's titles. The work
    per text is bounded by its tail occurrences times the group's distinct title lengths.
    """
    members = groups.select("phash", F.explode("titles").alias("page_title"))
    norm = members.select("phash", "page_title", underscored("page_title").alias("norm"),
                          F.regexp_extract("page_title", r"(\.[^.]*)$", 1).alias("tail"))
    shape = norm.groupBy("phash").agg(F.collect_set("tail").alias("tails"),
                                      F.collect_set(F.length("norm")).alias("lens"))
    texts = norm.join(_file_texts(wiki_page, page_text), "page_title", "left")
    marked = F.lit(False)
    for m in markers:
        marked = marked | F.coalesce(F.col("text").contains(m), F.lit(False))
    with_text = texts.where(F.col("text").isNotNull() & ~marked).select(
        "phash", "page_title", "norm", underscored("text").alias("ntext"))
    occ = (with_text.join(shape, "phash")
           .select("phash", "page_title", "norm", "ntext", "lens", F.explode("tails").alias("t"))
           .withColumn("_pieces", F.split("ntext", F.concat(F.lit(r"\Q"), F.col("t"), F.lit(r"\E")), -1))
           .where(F.size("_pieces") > 1)
           .select("phash", "page_title", "norm", "ntext", "lens", "t",
                   F.expr("transform(sequence(1, size(_pieces) - 1), i -> "
                          "aggregate(slice(_pieces, 1, i), 0, (acc, p) -> acc + length(p)) + i * length(t))")
                   .alias("ends")))
    cands = (occ.select("phash", "page_title", "norm", "ntext", F.explode("ends").alias("e"), "lens")
             .select("phash", "page_title", "norm", "ntext", "e", F.explode("lens").alias("len"))
             .where(F.col("e") - F.col("len") >= 0)
             .select("phash", "page_title", "norm",
                     F.expr("substring(ntext, e - len + 1, len)").alias("cand")))
    named = (cands.join(norm.select("phash", F.col("norm").alias("cand"), F.col("page_title").alias("other")),
                        ["phash", "cand"])
             .where(F.col("other") != F.col("page_title"))
             .select("phash", "page_title").distinct())
    dropped_marked = texts.where(F.col("text").isNotNull() & marked).select("phash", "page_title")
    return (members.join(named, ["phash", "page_title"], "left_anti")
            .join(dropped_marked, ["phash", "page_title"], "left_anti"))


def marked_history(revision: DataFrame, markers: Iterable[str]) -> DataFrame:
    """``(rev_page, rev_comment, rev_id)``: the pages and comments of revisions that hold one of ``markers``.

    All other revisions become one row without page and comment. The highest ``rev_id`` is kept, so this
    short table can stand for ``revision`` where processed pages are left out and new ids are given.
    """
    marked = reduce(or_, (F.col("rev_comment").contains(marker) for marker in markers))
    return (revision.groupBy(F.when(marked, F.col("rev_page")).alias("rev_page"), F.when(marked, F.col("rev_comment")).alias("rev_comment"))
            .agg(F.max("rev_id").alias("rev_id")))


def exclude_processed(pages: DataFrame, revision: DataFrame, marker: str, key: str = "page_id") -> DataFrame:
    """Pages with no past revision comment containing ``marker``, reverted edits included."""
    touched = (revision.where(F.col("rev_comment").contains(marker))
               .select(F.col("rev_page").alias(key)).distinct())
    return pages.join(touched, key, "left_anti")


def strip_check_categories(text):
    out = text
    for c in CHECK_CATEGORIES:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def duplicate_tag_plan(kept: DataFrame, wiki_page: DataFrame, page_text: DataFrame, revision: DataFrame,
                       marker: str = DUPLICATE_MARKER,
                       category: str = "Exact_duplicates_by_hash") -> DataFrame:
    """``(page_id, new_text, comment)``: tag each kept member with the duplicates category."""
    tag = "[[Category:" + category
    pages = (kept.join(_file_texts(wiki_page, page_text), "page_title")
             .where(F.col("text").isNotNull() & ~F.col("text").contains(tag)))
    pages = exclude_processed(pages, revision, marker)
    first = (pages.groupBy("page_id")
             .agg(F.min(F.struct(unsigned_order("phash").alias("u"), F.col("phash").alias("h"),
                                 F.col("text").alias("t"))).alias("s")))
    new_text = F.concat(strip_check_categories(F.col("s.t")), F.lit("\n" + tag + "|"), hash_hex("s.h"), F.lit("]]"))
    return first.select("page_id", new_text.alias("new_text"),
                        F.lit(f"Tagging exact duplicate ({marker})").alias("comment"))


def tag_duplicates(image: DataFrame, wiki_page: DataFrame, page_text: DataFrame, revision: DataFrame) -> DataFrame:
    """The tagging plan for all files with equal hashes whose pages don't name each other."""
    kept = exclude_linked(duplicate_groups(image), wiki_page, page_text)
    return duplicate_tag_plan(kept, wiki_page, page_text, revision)


def blocked_duplicate_tag_plan(labelled: DataFrame, wiki_page: DataFrame, page_text: DataFrame,
                               revision: DataFrame, marker: str = DUPLICATE_MARKER,
                               category: str = "Duplicates_within_block") -> DataFrame:
    """``(page_id, new_text, comment)``: tag each labelled block member with kind and hash."""
    tag = "[[Category:" + category
    pages = (labelled.join(_file_texts(wiki_page, page_text), "page_title")
             .where(F.col("text").isNotNull() & ~F.col("text").contains(tag)))
    pages = exclude_processed(pages, revision, marker)
    first = pages.groupBy("page_id").agg(F.min(F.struct("block_key", "kind", "hash_hex", "text")).alias("s"))
    new_text = F.concat(strip_check_categories(F.col("s.text")), F.lit("\n" + tag + "|"), F.col("s.kind"), F.lit(":"),
                        F.col("s.hash_hex"), F.lit("]]"))
    return first.select("page_id", new_text.alias("new_text"),
                        F.lit(f"Tagging block duplicate ({marker})").alias("comment"))


def merge_copies(image: DataFrame, wiki_page: DataFrame, categorylinks: DataFrame, globalimagelinks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The copies of byte-identical files to be given up, and the uses to change for them.

    The first is ``(filename, keep, n_uses, categories)``: ``categories`` are those of the copy's page that
    the page of ``keep`` lacks. The second holds each distinct use of a copy with the file to ``keep``.
    """
    copies = (sha1_duplicate_groups(image).select(F.explode("titles").alias("filename"), "keep").where(F.col("filename") != F.col("keep")))
    uses = globalimagelinks.join(copies.withColumnRenamed("filename", "gil_to"), "gil_to").distinct()
    names = copies.select("filename").union(copies.select("keep")).distinct()
    held = (wiki_page.where(F.col("page_namespace") == NS_FILE).select("page_id", F.col("page_title").alias("filename")).join(names, "filename", "left_semi")
            .join(categorylinks.select(F.col("cl_from").alias("page_id"), F.col("cl_to").alias("category")), "page_id").select("filename", "category").distinct())
    gained = (copies.join(held, "filename").join(held.withColumnRenamed("filename", "keep"), ["keep", "category"], "left_anti")
              .groupBy("filename").agg(F.sort_array(F.collect_set("category")).alias("categories")))
    counts = uses.groupBy(F.col("gil_to").alias("filename")).agg(F.count(F.lit(1)).alias("n_uses"))
    merged = (copies.join(counts, "filename", "left").join(gained, "filename", "left")
              .select("filename", "keep", F.coalesce("n_uses", F.lit(0).cast("long")).alias("n_uses"), F.coalesce("categories", F.array().cast("array<string>")).alias("categories")))
    return merged, uses


def merge_edits(merged: DataFrame, wiki_page: DataFrame, page_text: DataFrame) -> DataFrame:
    """``(page_id, new_text, comment)``: copies redirect to the file that stays, which gains their categories."""
    pages = (wiki_page.where(F.col("page_namespace") == NS_FILE).select("page_id", F.col("page_title").alias("title"))
             .join(page_text.select("page_id", "text"), "page_id", "left"))
    redirects = merged.select(F.col("filename").alias("title"), F.concat(F.lit("#REDIRECT [[File:"), F.col("keep"), F.lit("]]")).alias("redirect"))
    added = (merged.select(F.col("keep").alias("title"), F.explode("categories").alias("c")).groupBy("title")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_set("c")), lambda c: F.concat(F.lit("\n[[Category:"), c, F.lit("]]"))), "").alias("added")))
    comment = F.lit("Merging identical files").alias("comment")
    return (pages.join(redirects, "title").select("page_id", F.col("redirect").alias("new_text"), comment)
            .union(pages.join(added, "title").select("page_id", F.concat(F.coalesce("text", F.lit("")), "added"), comment)))
