"""Dialogues rendered from every participant's perspective.

For each speaker the whole dialogue is written once with that speaker as the assistant and all
others as users under their names. The mask marks the assistant's own turns, which a model learns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import written

PART_SIZE = 1 << 24  # bytes of speakers and texts in a part, with TURN_SIZE more for each turn
TURN_SIZE = 1 << 10
END = "<|end|>\n"


def _heading(speaker: Column, perspective: Column) -> Column:
    name = F.regexp_replace(speaker, r'["<>|\n]', "_")
    return F.when(speaker == perspective, F.lit("<|assistant|>\n")).otherwise(F.concat(F.lit('<|user name="'), name, F.lit('"|>\n')))


def _grouped(rows: DataFrame, *keys: Column | str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.array_sort(F.collect_set(F.struct("turn", "speaker", "text"))).alias("turns"))


def _large_views(rows: DataFrame, part_size: int) -> DataFrame:
    """``(dialogue, part, turns, perspective)`` for dialogues that outgrow one part.

    Turns are sorted over all tasks and cut by their running size, so neither a long dialogue nor a
    turn number with many rows lands in one task. All speakers see all parts, also where they are silent.
    """
    # Written, as the ranges of a sort may differ when it runs again.
    spread = written(rows.distinct().repartitionByRange("dialogue", "turn", "speaker", "text").withColumn("range", F.spark_partition_id()), "large-dialogues")
    earlier = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = (spread.groupBy("dialogue", "range").agg(F.sum("size").alias("size"))
              .select("dialogue", "range", earlier(Window.partitionBy("dialogue").orderBy("range")).alias("_before")))
    within = spread.withColumn("_within", earlier(Window.partitionBy("dialogue", "range").orderBy("turn", "speaker", "text")))
    parts = written(within.join(ranges, ["dialogue", "range"]).withColumn("part", F.floor((F.col("_before") + F.col("_within")) / part_size)), "dialogue-parts")
    views = parts.select("dialogue", "part").distinct().join(parts.select("dialogue", F.col("speaker").alias("perspective")).distinct(), "dialogue")
    return _grouped(parts, "dialogue", "part").join(views, ["dialogue", "part"])


def rotate_perspectives(turns: DataFrame, dialogue: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text",
                        part_size: int = PART_SIZE) -> DataFrame:
    """``(dialogue, part, perspective, n_turns, rendered, mask)``, one row for each speaker of each dialogue.

    ``mask`` holds ``(start, end)`` in code points for each turn of the assistant with its end mark.
    Turns are ordered by number, then speaker and text; turns that repeat in every field count once.
    A null speaker is ``unknown``, a null text empty, and markers written in a text are defused. A
    dialogue over ``part_size`` is rendered in parts, numbered in order, so none outgrows a row; a
    number is left out where a single turn outgrows a part. Turns without a dialogue id stand alone. Other columns are not read.
    """
    rows = turns.select(F.col(dialogue).alias("dialogue"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("speaker"),
                        F.replace(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"))
    rows = rows.withColumn("size", F.octet_length("speaker").cast("long") + F.octet_length("text") + TURN_SIZE)
    large = written(rows.where("dialogue IS NOT NULL").groupBy("dialogue").agg(F.sum("size").alias("size")).where(F.col("size") > part_size)
                    .select("dialogue"), "large-dialogue-ids")
    some = not large.isEmpty()
    alone = F.when(F.col("dialogue").isNull(), F.xxhash64("turn", "speaker", "text"))
    views = (_grouped(rows.join(large, "dialogue", "left_anti") if some else rows, "dialogue", alone.alias("_alone"))
             .select("dialogue", F.lit(0).cast("long").alias("part"), "turns", F.explode(F.array_distinct(F.transform("turns", lambda t: t["speaker"]))).alias("perspective")))
    if some:
        views = views.unionByName(_large_views(rows.join(large, "dialogue", "left_semi"), part_size))
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(_heading(t["speaker"], F.col("perspective"))).alias("head"), F.concat(t["text"], F.lit(END)).alias("body"),
        (t["speaker"] == F.col("perspective")).alias("own")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def add(done: Column, p: Column) -> Column:
        begin = done["at"] + F.char_length(p["head"])
        end = begin + F.char_length(p["body"])
        own = F.concat(done["mask"], F.array(F.struct(begin.alias("start"), end.alias("end"))))
        return F.struct(end.alias("at"), F.when(p["own"], own).otherwise(done["mask"]).alias("mask"))

    return (views.withColumn("_pieces", pieces)
            .select("dialogue", "part", "perspective", F.size("turns").alias("n_turns"),
                    F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("rendered"),
                    F.aggregate("_pieces", start, add, lambda done: done["mask"]).alias("mask")))
