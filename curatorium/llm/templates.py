"""Benchmark items in texts, also with other numbers, names or units.

Texts and items are read in three ways. As templates, numbers, names and units turn into typed
placeholders, and a word that opens a sentence counts once as a word and once as a name; literally,
every word counts as it stands. Punctuation and case go in all of them. Windows of words are joined
by hash. Where an item and a text run in step, the values behind the placeholders
must agree: equal values in the item stand for equal values in the text. A text is first searched in
blocks of half a window, and windows are read only around blocks that some item holds. Everything runs
as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bitmap import as_literal, bitmap, bits_for, holds
from .expressions import let
from .tables import written

WINDOW = 8
SHORTEST = 4
# Templates with sentence openings as words, the same with them as names, and literal words.
READINGS = WORDS, NAMES, LITERAL = range(3)
# Control characters, which no word holds.
NUMBER, NAME, UNIT = "\x01", "\x02", "\x03"
PLACEHOLDERS = (NUMBER, NAME, UNIT, NUMBER + UNIT)
# Common units of measure and money, as written after a number.
UNITS = ("%", "mm", "cm", "m", "km", "inches", "feet", "miles", "mg", "g", "kg", "pounds", "ml", "l", "litres", "liters",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "euros", "cents", "degrees")
# English words that often open a sentence and are no names there.
OPENERS = ("A", "After", "All", "An", "And", "Are", "As", "At", "Before", "But", "By", "Calculate", "Can", "Could", "Did", "Do", "Does", "Each", "Every",
           "Find", "For", "From", "Given", "Had", "Has", "Have", "He", "Her", "His", "How", "I", "If", "In", "Is", "It", "Its", "Let", "Many", "Name", "No",
           "Not", "Of", "On", "One", "Or", "She", "Should", "So", "Some", "That", "The", "Their", "Then", "There", "These", "They", "This", "Those", "To",
           "Was", "We", "Were", "What", "When", "Where", "Which", "While", "Who", "Whom", "Whose", "Why", "Will", "With", "Would", "You")
# Punctuation that may belong to a word or number, or end a sentence; all other marks are gaps.
PUNCTUATION = ".,:;?!/%'’‘-"
GAPS = r"""\x00-\x1F\x{A0}"#$&()*+<=>\[\\\]^_`{|}~@“”«»–—…¿¡\x{3000}-\x{3003}\x{3008}-\x{3011}・，。？！；：（）"""
# Scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FA}\x{30FC}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"


def spaced(text: Column) -> Column:
    """``text`` with one space between words and none around them.

    Each character of a script without spaces is a word. Marks that stand alone join the word before.
    """
    # Patterns first rule out most letters, which is much faster. Sharp s is lost in upper case.
    out = F.regexp_replace(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[ßẞ]", "ss"),
                           rf"(?![a-z ])[.,:;?!{UNSPACED}](?:(?<=[{UNSPACED}])|(?=\p{{L}})|(?<=\p{{L}}.)(?=[0-9]))", " $0 ")
    out = F.regexp_replace(out, f"(?![a-z])(?: [ {GAPS}]+|[{GAPS}][ {GAPS}]*)", " ")
    return F.btrim(F.regexp_replace(out, f" (?=[{PUNCTUATION}]+(?: |$))", ""), F.lit(f" {PUNCTUATION}"))


def _bare(text: Column) -> Column:
    # Final sigma is lost in upper case. Few texts have one, and contains() is much faster than replace() without a match.
    lower = let(F.lower(text), lambda t: F.when(t.contains("ς"), F.replace(t, F.lit("ς"), F.lit("σ"))).otherwise(t))
    # A pattern is much faster here than translate(), which looks up each character.
    return F.regexp_replace(lower, f"[{PUNCTUATION}]+", "")


def _template(text: Column) -> Column:
    """A spaced text with placeholders, its other words as they stand."""
    units = "|".join(sorted(UNITS, key=len, reverse=True))
    out = F.regexp_replace(text, r"[0-9]+(?:[.,:/][0-9]+)*", NUMBER)
    out = F.regexp_replace(out, rf"{NUMBER}( ?)(?:{units})(?![\p{{L}}0-9])", f"{NUMBER}$1{UNIT}")
    # A capital inside a sentence begins a name.
    return F.regexp_replace(out, rf"(?=\p{{Lu}})(?<=[\p{{L}}{NUMBER},;] )\p{{Lu}}[\p{{L}}\p{{M}}]*", NAME)


def _readings(text: Column, use: Callable[[Column], Column] = lambda readings: readings) -> Column:
    """``use`` of the words of a text in each of the ``READINGS``; what it returns is all that gets copied."""
    openers = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{M}}])(?!(?:{'|'.join(OPENERS)})(?![\p{{L}}\p{{M}}]))\p{{Lu}}[\p{{L}}\p{{M}}]*"
    words = lambda out: F.split(_bare(out), " ")
    return let(spaced(text), lambda plain: let(_template(plain), lambda t: let(
        F.array(words(t), words(F.regexp_replace(t, openers, NAME)), words(plain)), use)))


def _run(words: Column, at: Column, size: int) -> Column:
    """Hash of ``size`` words from position ``at``, which counts from 1."""
    return F.xxhash64(*(F.get(words, at + (k - 1)) for k in range(size)))


def _block(size: int) -> int:
    """Words in each block of a text that is searched for windows of ``size`` words.

    Blocks follow each other from the first word on. They are so short that the first one to begin
    in a window also ends in it.
    """
    return (size + 1) // 2


def _item_windows(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """``(item_id, reading, size, at, window, blocks, words, template)`` for all literal windows, and for templates that are mostly plain words.

    ``blocks`` are hashes of the runs of words in the window that can be the first block of a text there.
    """
    base = (items.select(F.col(item_id).alias("item_id"), _readings(F.col(text)).alias("readings"))
            .select("item_id", F.posexplode("readings").alias("reading", "_read"), F.get("readings", F.lit(LITERAL)).alias("_words"),
                    F.get("readings", F.lit(WORDS)).alias("_template")).distinct())
    literal = F.col("reading") == LITERAL
    base = base.withColumn("size", F.least(F.size("_words"), F.lit(WINDOW))).where(literal | (F.col("size") >= SHORTEST))
    runs = base.select("*", F.explode(F.sequence(F.lit(1), F.size("_read") - F.col("size") + 1)).alias("at"))
    part = lambda words: F.slice(words, F.col("at"), F.col("size"))
    plain_words = F.size(F.filter(part("_read"), lambda w: ~w.isin("", *PLACEHOLDERS)))
    by_size = lambda value: F.coalesce(*(F.when(F.col("size") == k, value(k)) for k in range(1, WINDOW + 1)))
    run = lambda before, size: _run(F.col("_read"), F.col("at") + before, size)
    return (runs.where(plain_words >= F.when(literal, 1).otherwise(F.ceil(0.6 * F.col("size"))))
            .select("item_id", "reading", "size", "at", by_size(lambda k: run(0, k)).alias("window"),
                    by_size(lambda k: F.array(*(run(before, _block(k)) for before in range(_block(k))))).alias("blocks"),
                    part("_words").alias("words"), part(F.when(literal, F.col("_template")).otherwise(F.col("_read"))).alias("template")))


def contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", min_share: float = 0.25) -> DataFrame:
    """``(doc_id, text_key, item_id, share, first_word, last_word, n_slots, n_changed)`` for items found in texts.

    ``share`` is the part of the item's windows that the text holds in step, at least ``min_share``,
    in the reading that finds most. ``n_slots`` counts the item's placeholder values there and
    ``n_changed`` those that differ in the text. A text that gives one value of an item two different
    ones does not match. Items under four words match literally only; null and empty texts, and items
    without a word, never match. Rows that repeat an id are told apart by ``text_key``, the text's
    ``xxhash64``; equal rows are reported once. Other columns are not read.
    """
    known = written(_item_windows(items, item_id, item_text), "item-windows")
    keys = known.select(F.explode(F.concat(F.array("window"), "blocks")).alias("key"))
    bits = bits_for(keys.distinct().count())
    wanted = as_literal(bitmap(keys, "key", bits))
    sizes = sorted(r["size"] for r in known.select("size").distinct().collect())  # eight values at most
    none = F.array().cast("array<struct<at:int,window:bigint,words:array<string>>>")

    def found(table: Column, readings: Column, reading: int, size: int) -> Column:
        words, block = F.get(readings, F.lit(reading)), _block(size)
        last = F.size(words) - size + 1
        blocks = F.filter(F.sequence(F.lit(1), last + block - 1, F.lit(block)), lambda at: holds(table, _run(words, at, block), bits))
        starts = F.flatten(F.transform(blocks, lambda at: F.sequence(F.greatest(at - block + 1, F.lit(1)), F.least(at, last))))
        windows = F.transform(starts, lambda at: F.struct(at.alias("at"), _run(words, at, size).alias("window")))
        # Windows without placeholders are equal in several readings; the first one reports them.
        new = lambda w: F.lit(True) if reading == WORDS else w["window"] != _run(F.get(readings, F.lit(WORDS)), w["at"], size)
        hits = F.filter(windows, lambda w: holds(table, w["window"], bits) & new(w))
        return F.when(last > 0, F.transform(hits, lambda w: F.struct(
            w["at"].alias("at"), w["window"].alias("window"), F.slice(F.get(readings, F.lit(LITERAL)), w["at"], size).alias("words")))).otherwise(none)

    hits = let(wanted, lambda table: _readings(F.col(text), lambda readings: F.concat(
        none, *(found(table, readings, reading, size) for size in sizes for reading in READINGS))))
    met = (docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("text_key"), F.explode(hits).alias("w"))
           .select("doc_id", "text_key", F.col("w.at").alias("doc_at"), "w.window", F.col("w.words").alias("doc_words"))
           .join(known.drop("blocks"), "window"))
    slots = F.filter(F.zip_with(F.zip_with("words", "doc_words", lambda a, b: F.struct(a.alias("item"), b.alias("doc"))), "template",
                                lambda pair, t: F.when(t.isin(*PLACEHOLDERS), pair)), lambda s: s.isNotNull())
    runs = (met.withColumn("step", F.col("doc_at") - F.col("at")).groupBy("doc_id", "text_key", "item_id", "reading", "step")
            .agg(F.count_distinct("at").alias("n"), F.min("doc_at").alias("first_word"), F.max(F.col("doc_at") + F.col("size") - 1).alias("last_word"),
                 F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"))
            .where(F.size(F.array_distinct(F.transform("slots", lambda s: s["item"]))) == F.size("slots")))
    totals = known.groupBy("item_id", "reading").agg(F.count_distinct("at").alias("total"))
    best = F.max_by(F.struct("first_word", "last_word", F.size("slots").alias("n_slots"),
                             F.size(F.filter("slots", lambda s: s["item"] != s["doc"])).alias("n_changed")), F.struct("share", -F.col("step"), -F.col("reading")))
    return (runs.join(totals, ["item_id", "reading"]).withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= min_share)
            .groupBy("doc_id", "text_key", "item_id").agg(F.max("share").alias("share"), best.alias("best"))
            .select("doc_id", "text_key", "item_id", "share", "best.*"))
