"""Exact join of near-equal texts in the metric space of Jaccard distance over word shingles.

The distance ``1 - |A & B| / |A | B|`` obeys the triangle inequality, and linked texts are at most
``RADIUS`` apart. The join works in these steps:

1. Every text becomes a set of hashed shingles; texts with equal sets share one ``set_id``.
2. Sets that could be linked meet in a region: two sets within the radius share one of the first
   ``n - ceil(3 n / 4) + 1`` shingles of any fixed order. The order puts crowded shingles last, so
   a passage that many texts quote does not bring them together. A set stays in a region only if
   its shingles from there on (``rest``) suffice for a link with a set of some length found there.
3. Each region elects pivots. Every set of the region is measured against them, and those within
   the radius of the first pivot form its cell, whose members are all connected through it.
4. Sets outside the cell go on as the next pivots, against the members that the triangle inequality
   leaves in reach: boundary members of the cell are compared again, the rest is not. This repeats
   until no region has an unmeasured set outside a cell. No pair within the radius is lost.
5. The links are contracted to connected components.

A text without words has an empty set and no link. Texts with fewer words than a shingle have one
shingle, the whole word sequence. Sets are compared by 64-bit hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .bitmap import bits_for, membership
from .tables import written
from .words import chunks, mix, windows, words

RADIUS = 0.25
CELLS = 1 << 22  # counters of the crowding sketch, whatever the input
BLOCK = 1 << 16


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted 64-bit hashes."""
    found = words(texts, lower=True)
    hashes, first = windows(found, size)
    cuts = np.searchsorted(found.row[first], np.arange(len(texts) + 1))
    word_cuts = np.searchsorted(found.row, np.arange(len(texts) + 1))
    for i in range(len(texts)):
        if cuts[i] < cuts[i + 1]:
            yield np.unique(hashes[cuts[i]:cuts[i + 1]])
        else:
            short = found.hash[word_cuts[i]:word_cuts[i + 1]]
            value = np.full(1, len(short), np.uint64)
            for word in short:
                value = mix(value ^ word)
            yield value[:len(short)]


def _blocks(cells: np.ndarray) -> Iterator[pa.RecordBatch]:
    for k in np.flatnonzero(cells.reshape(-1, BLOCK).any(axis=1)).tolist():
        yield pa.RecordBatch.from_pydict({"block": pa.array([k], pa.int32()), "cells": [cells[k * BLOCK:][:BLOCK].tobytes()]})


def _crowding(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    counts, waiting, held = np.zeros(CELLS, np.uint8), [], 0

    def add() -> None:
        new = np.bincount(np.concatenate(waiting).view(np.int64), minlength=CELLS)
        new += counts
        np.copyto(counts, np.minimum(new, 255, out=new), casting="unsafe")
        waiting.clear()

    for batch in batches:
        for part in chunks(batch, "text"):
            waiting += [s >> np.uint64(42) for s in shingle_sets(part["text"], size)]
            held += part["text"].nbytes
            if held > 1 << 24:
                add()
                held = 0
    if waiting:
        add()
    yield from _blocks(counts)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of counters added up."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, cells in zip(batch["block"].to_pylist(), batch["cells"].to_pylist()):
            total[k] = total.get(k, 0) + np.frombuffer(cells, np.uint8).astype(np.uint32)
    for k, cells in total.items():
        yield pa.RecordBatch.from_pydict({"block": pa.array([k], pa.int32()), "cells": [cells.tobytes()]})


def crowding_levels(texts: DataFrame, size: int) -> np.ndarray:
    """How many shingles each of ``CELLS`` hash ranges holds, on a scale from 0 to 63 that follows the mean.

    A shingle that many texts share always lies in a crowded range. The levels only order shingles,
    so a task may stop counting a range at 255.
    """
    schema = "block int, cells binary"
    counts = texts.select("text").mapInArrow(partial(_crowding, size=size), schema)
    total = np.zeros(CELLS, np.uint32)
    for row in counts.repartition(16, "block").mapInArrow(_merged, schema).collect():  # CELLS counters, in one job
        total[row.block * BLOCK:][:BLOCK] = np.frombuffer(row.cells, np.uint32)
    return np.minimum(total * np.float32(16 / max(16.0, float(total.mean()))), 63).astype(np.uint8)


def _enough(rest: Column, n: Column, m: Column) -> Column:
    """Whether ``rest`` common shingles would link sets of ``n`` and ``m`` shingles.

    Two sets first meet at the first shingle they share, so all they share is in the rest of both.
    """
    return 7 * rest >= 3 * (n + m)


def _with_partners(members: DataFrame) -> DataFrame:
    """``members`` without those whose rest is too short for a link with any length in their region.

    Heavily altered copies of a text leave its regions here, before they are compared with anyone.
    Lengths within 3 % count as one, so a region has a few hundred of them at most.
    """
    lengths = (members.groupBy("region", F.floor(F.log("n") * 32)).agg(F.min("n").alias("least"))
               .groupBy("region").agg(F.collect_list("least").alias("lengths")))
    fits = F.exists("lengths", lambda m: (3 * m <= 4 * F.col("n")) & (4.16 * m >= 3 * F.col("n")) & _enough(F.col("rest"), F.col("n"), m))
    return members.join(lengths, "region").where(fits).drop("lengths")


def shared_regions(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``(a, b, n, m)`` that meet in regions of two texts, and ``(region, set_id, n, rest)`` for larger ones.

    ``rest`` counts a set's shingles from the region's own one on, in the order of all shingles. Every
    region is shuffled once, and only those that several texts share are written.
    """
    every = (signed.select("set_id", F.col("n_shingles").alias("n"), F.posexplode("regions").alias("_place", "region"))
             .select("region", "set_id", "n", (F.col("n") - F.col("_place")).alias("rest")))
    order = Window.partitionBy("region").orderBy("set_id")
    size = F.count("*").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = every.select("*", size.alias("size"), *(F.lead(c).over(order).alias(f"next_{c}") for c in ("set_id", "n", "rest")))
    couple = (F.col("size") == 2) & (F.col("set_id") < F.col("next_set_id")) & _enough(F.least("rest", "next_rest"), F.col("n"), F.col("next_n"))
    # Equal sets from several tasks are neighbours here; the last one stays.
    member = (F.col("size") > 2) & ~F.col("set_id").eqNullSafe(F.col("next_set_id"))
    shared = written(found.where(couple | member), "shared-regions")
    couples = shared.where("size = 2").select(F.col("set_id").alias("a"), F.col("next_set_id").alias("b"), "n", F.col("next_n").alias("m")).distinct()
    return written(couples, "couples"), written(_with_partners(shared.where("size > 2").select("region", "set_id", "n", "rest")), "regions-with-partners")


def _central(members: DataFrame) -> DataFrame:
    """``members`` with ``shared``, the part of a set's regions that it shares.

    An original text shares nearly all of them with its altered copies, while each copy has regions
    of its own, so the original becomes the pivot and all copies are in its cell.
    """
    met = members.groupBy("set_id").agg((F.count("*") / (F.first("n") / 4 + 1)).alias("shared"))
    return members.join(met, "set_id")


def _profile(shingles: np.ndarray) -> bytes:
    """Numbers of shingles by hash range, with about four in each range."""
    bits = max(0, int(len(shingles)).bit_length() - 3)
    cells = (shingles >> np.uint64(1)) >> np.uint64(63 - bits)
    return np.minimum(np.bincount(cells.astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _signed(batches: Iterator[pa.RecordBatch], size: int, levels: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Set, profile and regions of every text; of equal sets in one task, the first alone has regions."""
    seen = {None}
    for batch in batches:
        for part in chunks(batch, "text"):
            out: dict[str, list] = {"set_id": [], "n_shingles": [], "profile": [], "regions": []}
            for s in shingle_sets(part["text"], size):
                n = len(s)
                order = np.sort((levels[s >> np.uint64(42)].astype(np.uint64) << np.uint64(58)) | (s >> np.uint64(6)))
                out["set_id"].append(int(mix(mix(s ^ np.uint64(n)).sum(keepdims=True)).view(np.int64)[0]) if n else None)
                out["n_shingles"].append(n)
                out["profile"].append(_profile(s))
                out["regions"].append(order[:0 if out["set_id"][-1] in seen else n - (3 * n + 3) // 4 + 1].view(np.int64))
                seen.add(out["set_id"][-1])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text_key"], pa.array(out["set_id"], pa.int64()), pa.array(out["n_shingles"], pa.int64()),
                 pa.array(out["profile"], pa.binary()), pa.array(out["regions"], pa.list_(pa.int64()))],
                names=["doc_id", "text_key", *out])


def _in_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose profiles do not rule out a link: profiles differ by no more than the sets do."""
    for batch in batches:
        keep = []
        for p, q, n, m in zip(*(batch[c].to_pylist() for c in ("one", "other", "n", "m"))):
            p, q = np.frombuffer(p, np.uint8).astype(np.int64), np.frombuffer(q, np.uint8).astype(np.int64)
            least = min(len(p), len(q))
            # A range that reached 255 may hold more, so wide ranges built from it prove nothing.
            exact = p.max() < 255 and q.max() < 255 or len(p) == len(q)
            apart = np.abs(p.reshape(least, -1).sum(1) - q.reshape(least, -1).sum(1)).sum()
            keep.append(not exact or 7 * apart <= n + m)
        yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b", "n", "m"])


def _measured(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The number of shingles that both texts of a pair hold."""
    for batch in batches:
        for part in chunks(batch, "one"):
            pairs = zip(shingle_sets(part["one"], size), shingle_sets(part["other"], size))
            common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in pairs]
            yield pa.RecordBatch.from_arrays([part["a"], part["b"], part["n"], part["m"], pa.array(common, pa.int64())],
                                             names=["a", "b", "n", "m", "common"])


def _met_sets(ids: DataFrame, signed: DataFrame) -> DataFrame:
    """``(set_id, text_key, profile)`` for the sets in ``ids (set_id)``, with the key of one text for each set."""
    every = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("text_key").alias("text_key"), F.first("profile").alias("profile"))
    return written(every.join(ids.distinct(), "set_id", "left_semi"), "met-sets")


def _texts_of(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """``(set_id, text)`` for the sets in ``pairs (a, b)``; hardly any other text leaves its task."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    keys = written(sets.select("set_id", "text_key").join(ids, "set_id", "left_semi"), "text-keys")
    wanted = membership(keys, "text_key", bits_for(keys.count()))
    once = texts.where(wanted(F.col("text_key"))).groupBy("text_key").agg(F.first("text").alias("text"))
    return written(once.join(keys, "text_key").select("set_id", "text"), "met-texts")


def _distances(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """``(a, b, distance, linked)`` for pairs ``(a, b, n, m)`` of sets; pairs proved out of reach are left out."""
    # Both sides name their columns anew, so that Spark shuffles the table once for the two joins.
    side = lambda table, key, column, name: table.select(F.col("set_id").alias(key), F.col(column).alias(name))
    near = written(pairs.join(side(sets, "a", "profile", "one"), "a").join(side(sets, "b", "profile", "other"), "b")
                   .mapInArrow(_in_reach, "a long, b long, n long, m long"), "near-pairs")
    found = _texts_of(near, sets, texts)
    both = near.join(side(found, "a", "text", "one"), "a").join(side(found, "b", "text", "other"), "b")
    measured = both.mapInArrow(partial(_measured, size=size), "a long, b long, n long, m long, common long")
    return measured.select("a", "b", (1 - F.col("common") / (F.col("n") + F.col("m") - F.col("common"))).alias("distance"),
                           (100 * F.col("common") >= 75 * (F.col("n") + F.col("m") - F.col("common"))).alias("linked"))


def links(signed: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """``(a, b)``: links between different sets that connect all sets within the radius of each other."""
    waiting, members = shared_regions(signed)
    sets = _met_sets(waiting.select(F.explode(F.array("a", "b")).alias("set_id")).union(members.select("set_id")), signed)
    state = _central(members).select("region", "set_id", "n", "rest", "shared", F.lit(True).alias("open"), F.lit(False).alias("core"), F.lit(None).cast("double").alias("home"))
    found, count, first = None, 1, True
    while first or not state.isEmpty():
        order = Window.partitionBy("region").orderBy(F.desc("shared"), "set_id")
        pivots = (state.where("open").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
                  .select("region", F.col("set_id").alias("pivot"), F.col("n").alias("pn"), F.col("rest").alias("pivot_rest"), F.col("home").alias("pivot_home"), "rank"))
        least, most = F.least("n", "pn"), F.greatest("n", "pn")
        window = F.coalesce(F.abs(F.col("home") - F.col("pivot_home")), F.lit(0.0))
        met = written(state.join(pivots, "region")
                      .select("*", F.least("set_id", "pivot").alias("a"), F.greatest("set_id", "pivot").alias("b"),
                              F.greatest(1 - least / most, window).alias("apart")), "meetings")
        # A little slack, for the rounding of distances held as doubles.
        pairs = (met.where((F.col("a") < F.col("b")) & _enough(F.least("rest", "pivot_rest"), F.col("n"), F.col("pn")) & (F.col("apart") <= RADIUS + 1e-9))
                 .select("a", "b", F.when(F.col("set_id") == F.col("a"), F.col("n")).otherwise(F.col("pn")).alias("n"),
                         F.when(F.col("set_id") == F.col("a"), F.col("pn")).otherwise(F.col("n")).alias("m")).distinct())
        if first:
            pairs = pairs.union(waiting.select(pairs.columns)).distinct()
        measured = written(_distances(pairs, sets, texts, size), "distances")
        new = measured.where("linked").select("a", "b")
        found = new if found is None else found.union(new)
        met = written(met.join(measured, ["a", "b"], "left")
                      .select("region", "set_id", "n", "rest", "shared", "open", "core", "home", "pivot", "apart", "distance", F.coalesce("linked", F.lit(False)).alias("linked")), "met")
        state = written(_remaining(met, first), "regions")
        count, first = count * 16 if count > 1 else 32, False
    return found


def _remaining(met: DataFrame, first: bool) -> DataFrame:
    """The members that regions still have to compare, and which of them become pivots (``open``).

    A pivot has met everyone and leaves. The cell of the first pivot is the core: its members are
    connected, so only sets outside it stay open. A later pivot that reaches the core takes its own
    cell into it. In the cell of any other pivot a set closes once everybody outside that cell is
    too far from the pivot to be within the radius of the set.
    """
    others = F.col("set_id") != F.col("pivot")
    if first:
        left = met.where(others).select("region", "set_id", "n", "rest", "shared", (~F.col("linked")).alias("open"), F.col("linked").alias("core"), F.col("distance").alias("home"))
    else:
        cells = met.where(others).groupBy("region", "pivot").agg(
            F.min(F.when(~F.col("linked"), F.coalesce("distance", F.greatest(F.col("apart"), F.lit(RADIUS))))).alias("nearest"),
            F.max(F.col("linked") & F.col("core")).alias("reaches"))
        alone = F.coalesce("nearest", F.lit(9.0)) - F.col("distance") > RADIUS + 1e-9
        found = (met.where(others & F.col("linked")).join(cells, ["region", "pivot"]).groupBy("region", "set_id")
                 .agg(F.max("reaches").alias("_joins"), F.max(F.col("reaches") | alone).alias("_closed")))
        left = (met.groupBy("region", "set_id").agg(*(F.first(c).alias(c) for c in ("n", "rest", "shared", "open", "core", "home")), F.max(~others).alias("_pivot"))
                .where("NOT _pivot").join(found, ["region", "set_id"], "left")
                .withColumn("open", F.col("open") & ~F.coalesce("_closed", F.lit(False)))
                .withColumn("core", F.col("core") | F.coalesce("_joins", F.lit(False))))
    active = left.groupBy("region").agg(F.count("*").alias("_n"), F.max("open").alias("_open")).where("_open AND _n > 1").select("region")
    return left.join(active, "region").select("region", "set_id", "n", "rest", "shared", "open", "core", "home")


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node that each node of ``edges (a, b)`` can reach.

    Each round takes the smallest label among neighbours and then the label of that label, so
    long chains shorten by half and more; the rounds end when no label changes.
    """
    both = written(edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                                  F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("e"))
                   .select("e.*").distinct(), "links")
    labels = written(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        heard = both.join(labels.select(F.col("node").alias("other"), "label"), "other").groupBy("node").agg(F.min("label").alias("heard"))
        hooked = labels.join(heard, "node").select("node", "label", F.least("label", "heard").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("far"))
        labels = written(hooked.join(jump, "next", "left")
                         .select("node", F.least("next", "far").alias("label"), (F.least("next", "far") < F.col("label")).alias("changed")), "labels")
        if labels.where("changed").isEmpty():
            return labels.select("node", F.col("label").alias("component"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5) -> DataFrame:
    """``(doc_id, text_key, n_shingles, class_id, component_id)`` for every row of ``docs``.

    ``class_id`` is the smallest id among texts with the same shingle set, ``component_id`` the
    smallest id reachable over links of similarity 0.75 or more. ``text_key`` is the text's
    ``xxhash64``. Null texts count as empty; empty sets stand alone under their own id. Rows that
    repeat an id are separate texts; a null id is never the smallest while there is another.
    Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    levels = crowding_levels(texts, size)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    signed = written(texts.select("doc_id", "text_key", "text").mapInArrow(
        partial(_signed, size=size, levels=levels),
        f"doc_id {id_type}, text_key long, set_id long, n_shingles long, profile binary, regions array<long>"), "shingle-sets")
    reached = components(links(signed, texts, size))
    classes = (signed.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
               .join(reached.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    smallest = classes.groupBy("component").agg(F.min("class_id").alias("component_id"))
    named = written(classes.join(smallest, "component").select("set_id", "class_id", "component_id"), "classes")
    alone = F.col("set_id").isNull()
    return (signed.select("doc_id", "text_key", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "text_key", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def distinct_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each component of near-equal texts, with all its columns.

    The row with the component's smallest id stays (of rows that share id and text, one). Texts
    without words are equal to nothing and all stay, except repeats of a row's id and text.
    """
    key: list[Column] = [F.col(doc_id).alias("_id"), F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("_key")]
    found = written(near_duplicates(docs, doc_id, text), "near-duplicates")
    group = F.struct("component_id", F.when(F.col("n_shingles") == 0, F.struct("doc_id", "text_key")))
    kept = (found.groupBy(group.alias("_group")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("_best"))
            .select(F.col("_best.doc_id").alias("_kept_id"), F.col("_best.text_key").alias("_kept_key")))
    # A row stays where it is if its id is its component's smallest and no other row has it; only the others are looked up.
    unsure = written(found.groupBy("doc_id").agg(F.count("*").alias("n"), F.max(~F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("leaves"))
                     .where("n > 1 OR leaves").select(F.xxhash64("doc_id").alias("id_hash")), "unsure-ids")
    listed = membership(unsure, "id_hash", bits_for(unsure.count()))(F.xxhash64(F.col(doc_id)))
    marked = docs.where(listed).select("*", *key)
    looked_up = (marked.join(kept, marked["_id"].eqNullSafe(kept["_kept_id"]) & (marked["_key"] == kept["_kept_key"]), "left_semi")
                 .dropDuplicates(["_id", "_key"]).drop("_id", "_key"))
    return docs.where(~listed).union(looked_up)
