"""A folder of Parquet tables that loads append to and replace by snapshot.

Each table is a folder of numbered snapshots, ``<root>/<table>/v=<n>/``. The
current snapshot is the highest one whose write committed (Spark's
``_SUCCESS`` marker). Appends add files to the current snapshot; a replace
writes the next snapshot and never touches the one that may still be read, so
a failed replace leaves the table as it was and readers never see half a write.
New snapshots take a number above every folder there is, so what a failed write
left behind is never in the way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class TableMissing(LookupError):
    """The warehouse has no committed snapshot of the table."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # -- snapshots ---------------------------------------------------------

    def _versions(self, name: str) -> list[int]:
        folder = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return []
        out = []
        for status in self._fs.listStatus(folder):
            child = status.getPath().getName()
            if status.isDirectory() and child.startswith("v="):
                if self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                    out.append(int(child[2:]))
        return sorted(out)

    def _next_version(self, name: str) -> int:
        """A number above those of all snapshots, committed or not."""
        folder = self._Path(f"{self.root}/{name}")
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        return max([int(n[2:]) for n in names if n.startswith("v=")], default=0) + 1

    def snapshot_path(self, name: str, version: int | None = None) -> str:
        versions = self._versions(name)
        if not versions:
            raise TableMissing(f"table {name!r} does not exist in {self.root}")
        v = versions[-1] if version is None else version
        return f"{self.root}/{name}/v={v:06d}"

    def latest_version(self, name: str) -> int:
        """The number of the current snapshot."""
        return int(self.snapshot_path(name).rpartition("=")[2])

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    # -- reads -------------------------------------------------------------

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.snapshot_path(name))
        return df.select(*columns) if columns else df

    def columns(self, name: str) -> list[str]:
        return self.table(name).columns

    # -- writes ------------------------------------------------------------

    def create(self, name: str, df: DataFrame) -> None:
        """Write the first snapshot of a new table (fails if the table exists)."""
        if self._versions(name):
            raise FileExistsError(f"table {name!r} already exists")
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/v={self._next_version(name):06d}")

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name; fails if the table or a column is missing."""
        target = self.table(name)
        missing = [c for c in target.columns if c not in df.columns]
        if missing:
            raise ValueError(f"rows for {name!r} lack columns {missing}")
        rows = df.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns])
        rows.write.mode("append").parquet(self.snapshot_path(name))

    def replace(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the table's next snapshot, matching columns by name; returns its path."""
        target = self.table(name)
        missing = [c for c in target.columns if c not in df.columns]
        if missing:
            raise ValueError(f"rows for {name!r} lack columns {missing}")
        rows = df.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns])
        path = f"{self.root}/{name}/v={self._next_version(name):06d}"
        rows.write.mode("errorifexists").parquet(path)
        return path

    def write_intermediate(self, relpath: str, df: DataFrame) -> DataFrame:
        """Persist ``df`` under the warehouse (cutting its lineage) and read it back."""
        path = f"{self.root}/_work/{relpath}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def write_counted(self, relpath: str, df: DataFrame, **counts: Column) -> tuple[DataFrame, dict[str, int]]:
        """``write_intermediate`` that also returns how many rows meet each condition of ``counts``.

        The rows are counted by the tasks that write them, which Spark counts
        once each even if executors are lost, so nothing is read again.
        """
        seen = Observation()
        written = self.write_intermediate(relpath, df.observe(seen, *[F.count_if(c).alias(name) for name, c in counts.items()]))
        found = seen.get
        return written, {name: int(found.get(name) or 0) for name in counts}

    def has_intermediate(self, relpath: str) -> bool:
        return self._fs.exists(self._Path(f"{self.root}/_work/{relpath}/_SUCCESS"))

    def intermediate_exists(self, relpath: str) -> bool:
        """True when anything was written under ``relpath`` (a folder of per-batch parts, say)."""
        return self._fs.exists(self._Path(f"{self.root}/_work/{relpath}"))

    def read_intermediate(self, relpath: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/_work/{relpath}")


def seed_warehouse(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> Warehouse:
    """A new warehouse at ``root`` holding a first snapshot of each given table."""
    wh = Warehouse(spark, root)
    for name, df in tables.items():
        wh.create(name, df)
    return wh
