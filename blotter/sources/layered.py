"""Keyed Parquet tables that take updates in layers and change all at once.

A table is a folder of layers and manifests. Each update writes its rows as one
new layer, then a manifest that names the layers in use; the newest finished
manifest is the table. A job that stops between the two leaves files that no
manifest names, and a reader sees the table either before or after an update.

Of several rows with one key, that with the largest order counts, wherever it
lies. A repeated or late update therefore changes nothing that is newer.

An update merges the layers before it that are no larger than what it has
merged so far. So layers at least double from one to the one below, there are
few of them, and a row is written again only about once per doubling of the
table: what an update writes follows its own size, not the table's.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows that one task merges, so that its memory doesn't follow the table's size.
TASK_ROWS = 100_000
#: Layers that this process wrote, by path: the only ones it may remove.
_OWN_LAYERS: set[str] = set()


@dataclass(frozen=True)
class LayeredTable:
    """A table at ``path`` with one row per ``keys``; ``defaults`` replace NULL in the columns that they name.

    One job at a time updates a table; any number may read it.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: list[str]
    order: list[str]
    defaults: dict[str, object] = field(default_factory=dict)

    def _fs(self, path: str):
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), target

    def _names(self, folder: str) -> list[str]:
        fs, root = self._fs(f"{self.path}/{folder}")
        return [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []

    def versions(self) -> list[int]:
        """Numbers of the finished manifests, ascending."""
        return sorted(int(n[:-5]) for n in self._names("manifests") if n.endswith(".json"))

    def layers(self, version: int | None = None) -> list[tuple[str, int]]:
        """Name and number of rows of each layer in use, oldest first."""
        if version is None:
            version = max(self.versions(), default=None)
        if version is None:
            return []
        fs, path = self._fs(f"{self.path}/manifests/{version}.json")
        stream = fs.open(path)
        try:
            return [tuple(x) for x in json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))]
        finally:
            stream.close()

    def _rows(self, layers: list[str]) -> DataFrame:
        if not layers:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/layers/{n}" for n in layers))

    def _latest(self, rows: DataFrame) -> DataFrame:
        """One row per key: that of the largest order, and of equal ones that of the largest values."""
        values = [c for c in rows.columns if c not in self.keys + self.order]
        latest = rows.groupBy(*self.keys).agg(F.max(F.struct(*self.order, *values)).alias("_row"))
        return latest.select(*self.keys, "_row.*").select(*rows.columns)

    def _merged(self, layers: list[tuple[str, int]]) -> DataFrame:
        """One row per key of several layers. Each has a key once at most, so the rows are dealt out evenly."""
        tasks = math.ceil(sum(rows for _, rows in layers) / TASK_ROWS)
        return self._latest(self._rows([name for name, _ in layers]).repartition(max(1, tasks), *self.keys))

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of the newest manifest, or of the one named; empty if nothing was written yet."""
        layers = self.layers(version)
        return self._rows([name for name, _ in layers]) if len(layers) < 2 else self._merged(layers)

    def _write_layer(self, rows: DataFrame) -> tuple[str, int]:
        name = uuid.uuid4().hex[:12]
        path = f"{self.path}/layers/{name}"
        _OWN_LAYERS.add(path)
        counted = Observation()
        rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return name, counted.get["rows"]

    def _commit(self, layers: list[tuple[str, int]]) -> None:
        """Write the next manifest under another name and rename it, so that it appears whole."""
        fs, draft = self._fs(f"{self.path}/manifests/{uuid.uuid4().hex[:12]}.draft")
        stream = fs.create(draft, False)
        stream.write(json.dumps(layers).encode())
        stream.close()
        number = max(self.versions(), default=-1) + 1
        _, target = self._fs(f"{self.path}/manifests/{number}.json")
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another job is updating {self.path}")
        self._remove_superseded()

    def _typed(self, rows: DataFrame) -> DataFrame:
        columns = StructType.fromDDL(self.schema)
        filled = [F.coalesce(F.col(c.name), F.lit(self.defaults[c.name])) if c.name in self.defaults else F.col(c.name)
                  for c in columns]
        return rows.select(*(v.cast(c.dataType).alias(c.name) for v, c in zip(filled, columns)))

    def upsert(self, rows: DataFrame) -> None:
        """Add ``rows``; a key keeps its row of the largest order. ``rows`` is read once, to its end."""
        layers = self.layers()
        new = self._write_layer(self._latest(self._typed(rows)))
        merged = new[1]
        keep = len(layers)
        while keep and layers[keep - 1][1] <= merged:
            keep -= 1
            merged += layers[keep][1]
        added = self._write_layer(self._merged([*layers[keep:], new])) if keep < len(layers) else new
        if added[1] or not layers:
            self._commit(layers[:keep] + [added])

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows``, which must have one row per key, the whole table."""
        self._commit([self._write_layer(self._typed(rows))])

    def unused(self, kept_versions: int = 2) -> list[str]:
        """Paths of layers that none of the newest manifests names: superseded, or left by a job that stopped."""
        used = {name for v in self.versions()[-kept_versions:] for name, _ in self.layers(v)}
        return [f"{self.path}/layers/{n}" for n in self._names("layers") if n not in used]

    def _remove_superseded(self) -> None:
        """Remove layers that this process wrote and that neither this manifest nor the one before it names.

        Readers of the manifest before can finish. Layers of other processes stay; ``unused`` lists them.
        """
        for path in self.unused():
            if path in _OWN_LAYERS:
                fs, target = self._fs(path)
                fs.delete(target, True)
                _OWN_LAYERS.discard(path)
