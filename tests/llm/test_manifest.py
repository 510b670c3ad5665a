"""The Merkle manifest against a plain tree over all rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from barsmith.llm.merkle_manifest import verify_rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def climb(levels, place, new):
    siblings = ""
    for nodes in levels[:-1]:
        run, at = nodes[place - place % 8:place - place % 8 + 8], place % 8
        siblings += "".join(run[:at] + run[at + 1:])
        new = sha("".join([*run[:at], new, *run[at + 1:]]))
        place //= 8
    return siblings, new


def expected(rows):
    """Per row (id, lang, text): what the manifest must say if the text arrives in capitals."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r[0], r[2]))):
        groups.setdefault(row[1], []).append(row)
    trees = [tree([leaf(i, t) for i, _, t in group]) for group in groups.values()]
    top = tree([t[-1][0] for t in trees])
    out = []
    for n, group in enumerate(groups.values()):
        for place, (i, _, text) in enumerate(group):
            inner, new = climb(trees[n], place, leaf(i, text and text.upper()))
            outer, new = climb(top, n, new)
            out.append((i, leaf(i, text), trees[n][-1][0], top[-1][0], sha(inner + outer), new, new == top[-1][0]))
    return sorted(out, key=str)


def found(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("hash", F.lit(1)).withColumn("tree", F.lit("x")).withColumn("place", F.lit(None).cast("int"))
    return sorted(map(tuple, verify_rows(docs, ["doc_id", "text"], {"text": F.upper("text")}).collect()), key=str)


def test_small_groups_nulls_and_repeated_rows(spark):
    rows = [(i, "en", f"text {i}") for i in range(9)] + [(20, "de", "ÄÖ"), (21, "", "x"), (22, None, None), (23, None, "UP"), (None, "de", "a"), (None, "de", "b"), (3, "en", "text 3"), (3, "en", "other")]
    rows += [(100 + i, f"lang{i}", "word") for i in range(12)]
    assert found(spark, rows) == expected(rows)


def test_trees_of_several_blocks(spark):
    rows = [(i * 7 % 40_009, "en" if i % 10 else "fr", f"text {i}" if i % 3 else "SAME") for i in range(40_009)]
    assert found(spark, rows) == expected(rows)


def test_one_row_and_none(spark):
    assert found(spark, [(1, "en", "a")]) == expected([(1, "en", "a")])
    assert found(spark, []) == []
