"""Keyed tables in layers: against a plain dictionary, across crashes, and in what they write."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from blotter.sources import layered
from blotter.sources.layered import LayeredTable

SCHEMA = "k int, v string, at int"


def _table(spark, tmp_path, **options):
    return LayeredTable(spark, f"{tmp_path}/t", SCHEMA, ["k"], ["at"], **options)


def _rows(table, version=None):
    return sorted(tuple(r) for r in table.read(version).collect())


def test_upserts_equal_a_dictionary(spark, tmp_path):
    draw, table, want = random.Random(5), _table(spark, tmp_path), {}
    assert _rows(table) == []
    for _ in range(8):
        rows = [(draw.randrange(60), draw.choice(["a", "b", None]), draw.randrange(9)) for _ in range(draw.randint(0, 25))]
        table.upsert(spark.createDataFrame(rows, SCHEMA))
        for k, v, at in rows:
            want[k] = max(want.get(k, (-1, "")), (at, v or ""))
        assert [(k, v or "", at) for k, v, at in _rows(table)] == sorted((k, v, at) for k, (at, v) in want.items())


def test_layers_double_so_updates_write_little(spark, tmp_path):
    table, written = _table(spark, tmp_path), []
    write = LayeredTable._write_layer

    def counted(self, rows):
        made = write(self, rows)
        written.append(made[1])
        return made

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LayeredTable, "_write_layer", counted)
        table.upsert(spark.range(4096).selectExpr("int(id) k", "'old' v", "0 at"))
        written.clear()
        for i in range(8):
            table.upsert(spark.range(16).selectExpr(f"int(id + {16 * i}) k", "'new' v", "1 at"))
            sizes = [n for _, n in table.layers()]
            assert all(a > b for a, b in zip(sizes, sizes[1:]))
    # The 4096 old rows are never written again.
    assert sum(written) <= 128 * 4
    assert sum(v == "new" for _, v, _ in _rows(table)) == 128


def test_files_without_a_manifest_change_nothing(spark, tmp_path, monkeypatch):
    table = _table(spark, tmp_path)
    table.upsert(spark.createDataFrame([(1, "a", 1)], SCHEMA))
    more = spark.createDataFrame([(1, "b", 2), (2, "c", 1)], SCHEMA)
    with monkeypatch.context() as patch:
        def crash(self, layers):
            raise OSError("stopped before the manifest")

        patch.setattr(LayeredTable, "_commit", crash)
        with pytest.raises(OSError):
            table.upsert(more)
    assert _rows(table) == [(1, "a", 1)]
    # A manifest that was not finished still has its draft's name.
    (tmp_path / "t/manifests/made-up.draft").write_text("[[")
    assert _rows(table) == [(1, "a", 1)]
    table.upsert(more)
    table.upsert(more)
    assert _rows(table) == [(1, "b", 2), (2, "c", 1)]


def test_replacement_is_seen_whole_and_keeps_the_version_before(spark, tmp_path):
    table = _table(spark, tmp_path, defaults={"v": "unknown"})
    for at in range(3):
        table.replace(spark.createDataFrame([(k, None, at) for k in range(at + 2)], SCHEMA))
    old, new = table.versions()[-2:]
    assert _rows(table, new) == _rows(table) == [(k, "unknown", 2) for k in range(4)]
    assert _rows(table, old) == [(k, "unknown", 1) for k in range(3)]
    assert len(os.listdir(f"{tmp_path}/t/layers")) == 2
    table.replace(spark.createDataFrame([], SCHEMA))
    assert _rows(table) == []


def test_only_own_layers_are_removed(spark, tmp_path, monkeypatch):
    table = _table(spark, tmp_path)
    table.replace(spark.createDataFrame([(1, "a", 1)], SCHEMA))
    monkeypatch.setattr(layered, "_OWN_LAYERS", set())
    for _ in range(3):
        table.replace(spark.createDataFrame([(1, "b", 1)], SCHEMA))
    assert len(table.unused()) == 1 and os.path.isdir(table.unused()[0])


def test_a_task_merges_few_rows_however_large_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layered, "TASK_ROWS", 100)
    table = _table(spark, tmp_path)
    table.upsert(spark.range(4000).selectExpr("int(id) k", "'old' v", "0 at"))
    table.upsert(spark.range(1000).selectExpr("int(id) k", "'new' v", "1 at"))
    assert len(table.layers()) == 2
    rows = table.read()
    tasks = rows.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in tasks) < 200 and rows.where("v = 'new'").count() == 1000
