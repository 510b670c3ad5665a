"""Near-duplicate documents: equal or similar sets of word shingles.

1. Each text becomes a set of shingle hashes and a *fast similarity sketch* of
   it: rounds of hashed placement put every shingle into one of many bins and
   keep the smallest value of each bin, until all bins are filled. Two sets
   agree in a bin with a probability equal to their similarity, and all bins
   of even the shortest text have a value.
2. Equal sets are folded into one class, whatever their number.
3. Bands of bins propose links between classes. Links chain classes into
   clusters, in which the exact sets are compared. A large cluster is cut into
   blocks, which are compared within themselves first and then pair by pair.
4. Every comparison returns only confirmed links between texts that were not
   known to be connected, never all pairs. The connected components of these
   links are the groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.words import Words, in_slices, mix, split_words, window_hashes
from barsmith.sinks.workspace import stage

BAND_ROWS = 8
#: Chance that the bands overlook a pair that is just as similar as asked for.
MISSED = 1e-5
#: A block of a cluster has about so many classes, or so many shingles.
BLOCK_CLASSES, BLOCK_SHINGLES = 128, 1 << 20


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in a row, and where each text's begin (and the end).

    A text of fewer than ``size`` words has them all as its one shingle; A-Z count as a-z.
    """
    hashes, count = words.hashes(fold=True), np.diff(words.first)
    starts = words.windows(size)
    found, text = [window_hashes(hashes, starts, size)], [words.text_of()[starts]]
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        found.append(window_hashes(hashes, words.first[short], n))
        text.append(short)
    values, text = np.concatenate(found), np.concatenate(text)
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def sketches(values: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` smallest values for each set; sets must not be empty."""
    empty = np.uint64(2**64 - 1)
    out = np.full((len(first) - 1, bins), empty)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for turn in range(2 * bins):
        hashed = mix(values + np.uint64((turn + 1) * 0xD1342543DE82EF95 % 2**64))
        place = (hashed >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32) if turn < bins else np.full(len(values), turn - bins, np.uint64)
        # Later rounds have larger values, so they fill only bins that are still empty.
        value = np.uint64(turn << 48) | (hashed & np.uint64(2**48 - 1))
        np.minimum.at(out.reshape(-1), owner * bins + place.astype(np.int64), value)
        open_sets = (out == empty).any(axis=1) if turn == 0 else open_sets & (out == empty).any(axis=1)
        left = open_sets[owner]
        if not left.any():
            break
        if not left.all():
            values, owner = values[left], owner[left]
    return out


def confirmed_links(values: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs of sets with 100 * common >= percent * united, as positions."""
    size = np.diff(first)
    owner = np.repeat(np.arange(len(size)), size)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column = np.unique(column[shared], return_inverse=True)[1]
    bits = np.zeros((len(size), int(column.max(initial=0)) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (owner[shared], column // 64), np.uint64(1) << (column % 64).astype(np.uint64))
    # A set whose shared part is too small for any link needs no comparison.
    left = np.flatnonzero(100 * np.bincount(owner[shared], minlength=len(size)) >= percent * size)
    links = []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            common = np.bitwise_count(bits[left] & bits[one]).sum(axis=1).astype(np.int64)
            linked = 100 * common >= percent * (size[left] + size[one] - common)
            links += [(int(one), int(x)) for x in left[linked]]
            reached += list(left[linked])
            left = left[~linked]
    return links


def joining(links: list[tuple[int, int]], groups: np.ndarray) -> list[tuple[int, int]]:
    """The links that connect groups not connected by an earlier one."""
    root = {g: g for g in groups.tolist()}

    def find(g: int) -> int:
        while root[g] != g:
            root[g] = g = root[root[g]]
        return g

    kept = []
    for a, b in links:
        x, y = find(int(groups[a])), find(int(groups[b]))
        if x != y:
            root[x] = y
            kept.append((a, b))
    return kept


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_shingles, component_id and kept.

    Two documents are linked if their sets of distinct ``shingle_words``-word
    shingles have 100 * common >= percent * united. ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks the document that has it,
    so one of each group stays. Documents without words, or with a null id, are
    linked with nothing and kept; rows that repeat an id share its group. The
    links of the sketch are confirmed on the full sets, and the bands overlook a
    pair at the limit with a chance of at most :data:`MISSED`.
    """
    spark = docs.sparkSession
    bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    factors = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    salts = mix(np.arange(bands, dtype=np.uint64) + np.uint64(99))

    def sketch(batches):
        for batch in batches:
            for part in in_slices(batch, "text"):
                values, first = shingle_sets(split_words(part["text"]), shingle_words)
                size = np.diff(first)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(k)))]) for k in (1, 2)]
                has = np.flatnonzero(size)
                rows = sketches(values, np.append(first[:-1][has], first[-1]), bands * BAND_ROWS).reshape(len(has), bands, BAND_ROWS)
                keys = np.ascontiguousarray(mix((rows * factors).sum(axis=2, dtype=np.uint64) + salts)).view(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.where(size > 0, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays(part["id"].chunks) if isinstance(part["id"], pa.ChunkedArray) else part["id"], pa.array(size), *(pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1))),
                ], names=["id", "n_shingles", "set_a", "set_b", "bands"])

    sketched = stage(spark, texts.mapInArrow(sketch, "id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    classes = stage(spark, sketched.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")

    members = classes.select("id", F.explode("bands").alias("band"))
    shared = stage(spark, members.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n"), "bands")
    # A class and all that its bands lead to are linked through the least of them, as near copies share most of those.
    led = members.join(shared, "band").groupBy("id").agg(F.min("least").alias("b"), F.collect_set("least").alias("to"))
    proposed = led.select("b", F.explode(F.array_union("to", F.array("id"))).alias("a")).where("a != b").distinct()
    clusters = connected_components(spark, proposed).join(classes.select(F.col("id").alias("node"), "n_shingles"), "node")
    clusters = stage(spark, clusters, "clusters")
    blocks = stage(spark, clusters.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")), "blocks")
    blocked = clusters.join(blocks, "component").select(
        F.col("node").alias("id"), "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("own"))

    def compare(rows: pa.Table) -> pa.Table:
        found, sizes = [], []
        for part in in_slices(rows, "text"):
            values, first = shingle_sets(split_words(part["text"]), shingle_words)
            found.append(values)
            sizes.append(np.diff(first))
        links = confirmed_links(np.concatenate(found), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), percent)
        links = joining(links, rows["known"].to_numpy())
        ids = rows["id"].to_numpy()
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    def compared(cells: DataFrame) -> DataFrame:
        rows = texts.join(cells, "id").select("cell", "id", "known", "text")
        return stage(spark, rows.groupBy("cell").applyInArrow(compare, "a long, b long"), "links")

    links = compared(blocked.select("id", F.col("id").alias("known"), F.xxhash64("component", "own").alias("cell")))
    groups = connected_components(spark, links)
    if not blocks.where("blocks > 1").isEmpty():
        known = blocked.where("blocks > 1").join(groups.select(F.col("node").alias("id"), F.col("component").alias("known")), "id", "left")
        pairs = known.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("other != own")
        across = compared(pairs.select("id", F.coalesce("known", "id").alias("known"), F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))
        groups = connected_components(spark, links.union(across))
    named = stage(spark, classes.join(groups, classes.id == groups.node, "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component")), "groups")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketched.drop("bands").join(named, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
