"""Published tables in Spark's catalog, and writers that refuse or append."""

from __future__ import annotations

import os

import pytest
from barsmith.schemas import FRESHNESS_LOG, SchemaMismatch, columns
from barsmith.sinks.writers import append_rows, write_table

SCHEMA = columns("id BIGINT, note STRING")


def test_writers_refuse_other_schemas_and_append_without_dropping_repeats(spark, scratch_dir):
    path = os.path.join(scratch_dir, "log")
    rows = spark.createDataFrame([(1, "a")], SCHEMA)
    append_rows(rows, path, SCHEMA)
    append_rows(rows, path, SCHEMA)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "a")] * 2
    for wrong in (rows.drop("note"), rows.withColumnRenamed("note", "text"), rows.selectExpr("cast(id as int) id", "note"), rows.select("note", "id")):
        with pytest.raises(SchemaMismatch):
            write_table(wrong, path, SCHEMA)
    with pytest.raises(SchemaMismatch):
        append_rows(rows, path, FRESHNESS_LOG)
    assert spark.read.parquet(path).count() == 2
