"""Passages of benchmark items in documents, found with DataFrame operations alone.

An item gives one window per run of ``window_words`` consecutive words. To hold
a window, a document must hold each of its words, so it is enough to join on
one: the *prefix* of the window when its words are ordered by rarity in the
documents. The place of that word in the window and in the document says where
the window would begin; it must fit into the document, and then its words are
compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.sinks.workspace import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words: ASCII other than digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows of the benchmark side up to which it is sent to all executors; larger ones are joined by shuffling.
BROADCAST_ROWS = 200_000


def text_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case; none for a null text."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), _BETWEEN), "")


def item_windows(items: DataFrame, window_words: int, item_col: str, text_col: str) -> DataFrame:
    """(words, items): each distinct window and the sorted ids of the items that have it.

    An item with fewer words, but not none, is one window.
    """
    split = items.select(F.col(item_col).cast("string").alias("item"), text_words(F.col(text_col)).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window_words + 1, F.lit(1)))
    return split.withColumn("start", F.explode(starts)).select("item", F.slice("all", F.col("start"), F.lit(window_words)).alias("words")).groupBy("words").agg(
        F.sort_array(F.collect_set("item")).alias("items"))


def _with_small(large: DataFrame, small: DataFrame, on: str, rows: int) -> DataFrame:
    return large.join(F.broadcast(small) if rows <= BROADCAST_ROWS else small, on)


def find_contamination(docs: DataFrame, items: DataFrame, window_words: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document: n_words, n_hit, n_items, items and contaminated.

    A word is hit if it lies in an occurrence of a window; ``items`` lists the
    ids of the items with occurring windows, as sorted strings. Null and empty
    texts have no words. Items without an id hit words but are not listed; items
    that share an id count as one. Rows that repeat a document id are judged one
    by one.
    """
    spark = docs.sparkSession
    windows = stage(spark, item_windows(items, window_words, item_col, item_text_col), "windows")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    words = texts.select("id", text_words(F.col("text")).alias("words"))

    vocabulary = stage(spark, windows.select(F.explode("words").alias("word")).distinct(), "vocabulary")
    counted = _with_small(words.select(F.explode("words").alias("word")), vocabulary, "word", vocabulary.count()).groupBy("word").agg(F.count("*").alias("n"))
    placed = windows.select(F.posexplode("words").alias("place", "word"), "words", "items").join(counted, "word")
    # A window with a word that no document has occurs nowhere; the others are found by their rarest word.
    rarest = placed.groupBy("words", "items").agg(F.count("*").alias("found"), F.min_by(F.struct("word", "place"), F.struct("n", "word", "place")).alias("rarest"))
    prefixes = stage(spark, rarest.where(F.col("found") == F.size("words")).select(
        "rarest.word", "rarest.place", F.size("words").alias("size"), F.array_join("words", " ").alias("window"), "items"), "prefixes")

    places = words.select("id", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word"))
    grouped = prefixes.groupBy("word").agg(F.collect_list(F.struct("place", "size", "window", "items")).alias("windows"))
    near = _with_small(places, grouped, "word", prefixes.count()).select("id", "n_words", "at", F.explode("windows").alias("w"))
    start = F.col("at") - F.col("w.place")
    fitting = near.where((start >= 0) & (start + F.col("w.size") <= F.col("n_words")))
    candidates = fitting.groupBy(F.col("id").alias("owner")).agg(F.collect_set(F.struct(start.alias("start"), "w.size", "w.window", "w.items")).alias("candidates"))

    found = texts.join(candidates, F.col("id").eqNullSafe(F.col("owner")), "left").select("id", text_words(F.col("text")).alias("words"), "candidates")
    same = F.filter("candidates", lambda c: F.array_join(F.slice("words", c.start + 1, c.size), " ") == c.window)
    hits = found.select("id", F.size("words").alias("n_words"), F.array_sort(F.coalesce(same, F.array())).alias("hits"))
    hit_words = F.aggregate("hits", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda done, h: F.struct(
        F.greatest(done.end, h.start + h["size"]).alias("end"),
        (done.n + F.greatest(h.start + h["size"] - F.greatest(done.end, h.start), F.lit(0))).alias("n")), lambda done: done.n)
    listed = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"]))))
    judged = hits.select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), hit_words.cast("long").alias("n_hit"), listed.alias("items")).select(
        id_col, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items", (F.col("n_hit") > 0).alias("contaminated"))
    # Stored, because Spark would move a caller's filter on these columns to where it splits the text for each comparison.
    return stage(spark, judged, "contamination")
