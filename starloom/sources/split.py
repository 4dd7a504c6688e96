"""A keyed table split by a hash of its key, so that an update rewrites only the parts it touches.

The rows of a part lie in a folder of their own. A version of the table is a
short list that names the current folder of each part; it is a snapshot of the
warehouse like any other table, so a version counts once its list is committed
and a failed update leaves the table as it was. Folders are never changed, and
two versions share those of all parts that no update between them touched. The
rows that changed between two versions are thus found in the other parts alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.warehouse import Warehouse

#: Rows of a part when the number of parts isn't given.
ROWS_EACH = 1_000_000
_LIST = "part int, folder string, source string, batch long"


class _Version(NamedTuple):
    folders: dict[int, str]
    #: The last batch of each source that this version holds.
    batches: dict[str, int]


class SplitTable:
    """The table ``name`` of a warehouse. All rows with the same ``key`` lie in the same part."""

    def __init__(self, wh: Warehouse, name: str, key: str):
        self.wh, self.name, self.key = wh, name, key
        self.parts = wh.table(f"{name}_layout").schema["_part"].metadata["parts"]

    @classmethod
    def create(cls, wh: Warehouse, name: str, rows: DataFrame, key: str, parts: int | None = None) -> SplitTable:
        """Write ``rows`` as the first version, in ``parts`` parts or as many as a million rows each need."""
        parts = parts or rows.count() // ROWS_EACH + 1
        wh.create(f"{name}_layout", rows.limit(0).withColumn("_part", F.lit(0).alias("_part", metadata={"parts": parts})))
        table = cls(wh, name, key)
        table._commit(_Version({}, {}), rows, range(parts), first=True)
        return table

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def _version(self, version: int | None = None) -> _Version:
        rows = self.wh.spark.read.parquet(self.wh.snapshot_path(f"{self.name}_parts", version)).collect()
        return _Version({r.part: r.folder for r in rows if r.folder}, {r.source: r.batch for r in rows if r.source})

    def _read(self, folders: dict[int, str]) -> DataFrame:
        kinds = self.wh.table(f"{self.name}_layout").drop("_part")
        if not folders:
            return kinds
        paths = [f"{self.wh.root}/{self.name}_rows/{folder}/_part={part}" for part, folder in sorted(folders.items())]
        return self.wh.spark.read.schema(kinds.schema).parquet(*paths)

    def _commit(self, before: _Version, rows: DataFrame, touched: Sequence[int], source: str | None = None, batch: int = 0, first: bool = False) -> None:
        folder, spark = uuid.uuid4().hex[:12], self.wh.spark
        path = f"{self.wh.root}/{self.name}_rows/{folder}"
        rows.withColumn("_part", self._part()).hint("rebalance", "_part").write.partitionBy("_part").parquet(path)
        # A part without a row has no folder.
        filled = {r[0] for r in spark.read.schema("_part int").parquet(path).distinct().collect()} if touched else set()
        kept = {part: old for part, old in before.folders.items() if part not in set(touched)}
        batches = before.batches | ({source: batch} if source else {})
        entries = [(part, at, None, None) for part, at in {**kept, **dict.fromkeys(filled, folder)}.items()]
        entries += [(None, None, name, last) for name, last in batches.items()]
        write = self.wh.create if first else self.wh.replace
        write(f"{self.name}_parts", spark.createDataFrame(entries, _LIST).coalesce(1))

    def version(self) -> int:
        """The number of the current version."""
        return self.wh.latest_version(f"{self.name}_parts")

    def rows(self, version: int | None = None) -> DataFrame:
        """All rows of a version, by default the current one."""
        return self._read(self._version(version).folders)

    def update(self, keys: DataFrame, fold: Callable[[DataFrame], DataFrame], source: str | None = None, batch: int = 0) -> list[int]:
        """Replace the parts that hold ``keys`` by what ``fold`` makes of their rows; returns their numbers.

        ``keys`` has the key column, and ``fold`` may add, change and drop rows
        with these keys. With a ``source``, the version notes the number of the
        ``batch`` it applied, and a batch that is not beyond the last one noted
        changes nothing. One writer at a time.
        """
        now = self._version()
        if source and batch <= now.batches.get(source, -1):
            return []
        touched = [r[0] for r in keys.where(F.col(self.key).isNotNull()).select(self._part()).distinct().collect()]
        if touched:
            old = self._read({part: folder for part, folder in now.folders.items() if part in set(touched)})
            self._commit(now, fold(old), touched, source, batch)
        return sorted(touched)

    def changed_since(self, version: int, ignore: Sequence[str] = ()) -> DataFrame:
        """Rows that are new or differ from those of an earlier version in a column that isn't ignored; for tables with one row for each key."""
        then, now = self._version(version).folders, self._version().folders
        moved = {part for part in now if now[part] != then.get(part)}
        old, new = (self._read({part: at for part, at in side.items() if part in moved}) for side in (then, now))
        told = [F.col(f.name).cast("string") if isinstance(f.dataType, T.VariantType) else F.col(f.name) for f in new.schema if f.name not in (self.key, *ignore)]
        before = old.select(self.key, F.struct(*told).alias("_before"))
        same = F.struct(*told).eqNullSafe(F.col("_before"))
        return new.join(before, self.key, "left").where(F.col("_before").isNull() | ~same).select(new.columns)
