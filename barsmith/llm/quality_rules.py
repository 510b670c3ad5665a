"""Quality rules whose cutoffs keep the share of wrongly rejected documents in bounds.

Each rule rejects documents with a large value of one measure. How large is
decided per stratum on labelled documents: a cutoff counts as safe if an exact
binomial test shows that it rejects less than the allowed share of good
documents. The error level is divided by the number of all tests made
(strata x rules x cutoffs), so all chosen cutoffs are safe at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.words import in_slices, split_words, window_hashes
from barsmith.sinks.workspace import stage

#: Good documents that all rules together may reject, and the chance that a guarantee fails.
FALSE_REJECTIONS, ERROR = 0.02, 0.05
#: Cutoffs tried for every rule; measures are shares between 0 and 1.
CUTOFFS = 20
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


def rules() -> dict[str, Column]:
    """The measure of each rule, from the columns of :func:`measure_texts` with lines."""
    return {"symbols": _share("n_symbols", "word_chars"), "repeated_words": _share("n_repeat_words", "n_words"), "repeated_lines": _share("n_dup_lines", "n_lines")}


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_lines: bool = False) -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Characters are code points. A line counts as repeated if it has a word and
    equals an earlier line; a word, if it lies in a 5-word window that the text
    holds twice or more. A null text counts as empty, with zeros. ``with_lines``
    adds n_lines, the lines that have a word.
    """
    names = (*_MEASURES, "n_lines") if with_lines else _MEASURES

    def measure(batches):
        for batch in batches:
            for part in in_slices(batch, "text"):
                words = split_words(part["text"])
                inside = np.zeros(len(words.data) + 1, np.int8)
                inside[words.starts] += 1
                inside[words.ends] -= 1
                leads = (words.data & 0xC0) != 0x80
                lines = [[x for x in (t or "").split("\n") if x.strip(" \t\n\v\f\r")] for t in part["text"].to_pylist()]
                starts = words.windows(5)
                owner, hashes = words.text_of()[starts], window_hashes(words.hashes(), starts, 5)
                order = np.lexsort((hashes, owner))
                same = np.zeros(len(order) + 1, bool)
                same[1:-1] = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
                again = starts[order][same[1:] | same[:-1]]
                edge = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(edge, again, 1)
                np.add.at(edge, again + 5, -1)
                covered = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
                columns = (np.diff(words.first), _per_text(leads & (np.cumsum(inside[:-1]) > 0), words.offsets), _per_text(_SYMBOLS[words.data], words.offsets), [len(x) - len(set(x)) for x in lines], np.diff(covered[words.first]), [len(x) for x in lines])[:len(names)]
                yield pa.RecordBatch.from_arrays([part["id"], *(pa.array(c, pa.int64()) for c in columns)], names=["id", *names])

    kind = dict(docs.dtypes)[id_col]
    measured = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(measure, f"id {kind}, " + ", ".join(f"{m} long" for m in names))
    return measured.withColumnRenamed("id", id_col)


def log_at_most(rejected: int, good: int, share: float) -> float:
    """Log of the chance of at most ``rejected`` among ``good`` trials that each have probability ``share``."""
    k = np.arange(rejected + 1)
    log_factorial = np.concatenate([[0], np.cumsum(np.log(np.arange(1, good + 1)))])
    terms = log_factorial[good] - log_factorial[k] - log_factorial[good - k] + k * math.log(share) + (good - k) * math.log1p(-share)
    return float(terms.max() + np.log(np.exp(terms - terms.max()).sum()))


def safe_cutoffs(labelled: DataFrame, false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """(stratum, rule, cutoff) from rows (stratum, good, one share per rule).

    The lowest safe cutoff is taken, if it rejects any document labelled as bad.
    A stratum with too few labels, or none that a rule tells apart, gets no cutoff.
    """
    names = list(rules())
    steps = F.stack(F.lit(len(names)), *(x for n in names for x in (F.lit(n), F.least(F.floor(F.col(n) * CUTOFFS), F.lit(CUTOFFS - 1)).cast("int")))).alias("rule", "step")
    counts = labelled.select("stratum", "good", steps).groupBy("stratum", "rule", "step").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    tests = max(1, labelled.select("stratum").distinct().count()) * len(names) * CUTOFFS

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        by_step = rows.set_index("step")[["good", "bad"]].reindex(range(CUTOFFS), fill_value=0)
        above = by_step[::-1].cumsum()[::-1].shift(-1, fill_value=0)  # rejected by a cutoff at the end of each step
        good = int(by_step["good"].sum())
        safe = [s for s in range(CUTOFFS - 1) if above["bad"][s] and log_at_most(int(above["good"][s]), good, false_rejections / len(names)) <= math.log(error / tests)]
        return pd.DataFrame({"stratum": rows["stratum"][:1], "rule": rows["rule"][:1], "cutoff": [(safe[0] + 1) / CUTOFFS]}) if safe else rows[["stratum", "rule"]][:0].assign(cutoff=0.0)

    return counts.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff double")


def judge_documents(docs: DataFrame, labels: DataFrame, stratum_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its measures, base_failed and kept.

    ``base_failed`` marks texts of fewer than 10 words, or with more than a
    fifth of their words in repeated windows. Of the rest, ``kept`` is false if a
    rule's value reaches the cutoff of the document's stratum. ``labels`` has
    ``quality`` 1 for good and 0 for bad documents; others are not used. A null
    stratum is one of its own.
    """
    spark = docs.sparkSession
    key = F.struct(F.col(id_col).alias("id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"))
    measured = stage(spark, measure_texts(docs.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text", with_lines=True), "measures")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measured.select("key.id", "key.stratum", *_MEASURES, failed.alias("base_failed"), *(c.alias(n) for n, c in rules().items()))
    known = labels.where("quality in (0, 1)").groupBy(F.col(id_col).alias("id")).agg((F.min("quality") == 1).alias("good"))
    cutoffs = safe_cutoffs(measured.where(~F.col("base_failed")).join(known, "id")).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    rejected = F.lit(False)
    for name in rules():
        rejected = rejected | F.coalesce(F.col(name) >= F.col("cutoffs")[name], F.lit(False))
    return measured.join(cutoffs, "stratum", "left").select(F.col("id").alias(id_col), *_MEASURES, "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))
