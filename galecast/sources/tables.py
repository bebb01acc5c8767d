"""Stage tables stored as Parquet with all-or-nothing visibility.

Every write goes to a new numbered version folder; Spark's file committer
writes ``_SUCCESS`` only after every task committed, and readers take the
highest version that has it. A job killed half-way therefore leaves no
visible partial table, and re-running a step with the same version number
overwrites its own unfinished attempt. Only folders this module created are
ever overwritten.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galecast.session import checkpoint_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a finished Spark write."""
    return path_exists(spark, folder.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, folder: str) -> list[str]:
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def content_mark(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when a file under ``paths`` is added, removed or written anew."""
    found = []
    for path in paths:
        fs, p, _ = _fs(spark, path)
        files = fs.listFiles(p, True) if fs.exists(p) else None
        while files is not None and files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


class VersionedTable:
    """A table under ``root`` kept as ``v=NNNNNNNN`` folders; the newest committed one is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith("v="):
                v = int(name[2:])
                if committed(self.spark, self._dir(v)):
                    out.append(v)
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None, before: int | None = None) -> DataFrame | None:
        """The newest committed version, or a given one, or the newest below ``before``."""
        if version is not None:
            v = version
        else:
            older = [x for x in self.versions() if before is None or x < before]
            v = older[-1] if older else None
        if v is None:
            return None
        return self.spark.read.parquet(self._dir(v))

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as ``version`` (default: one past the newest) and return it re-read."""
        if version is None:
            cur = self.current_version()
            version = 0 if cur is None else cur + 1
        path = self._dir(version)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def write_apart(df: DataFrame, column: str, tables: dict[str, VersionedTable]) -> None:
    """Write ``df`` in one pass, each row to the table whose name is in ``column``, as a new version of all ``tables``.

    ``column`` itself is not stored. A version shows up whole or not at all,
    and a table without rows gets an empty one.
    """
    spark = df.sparkSession
    staging = f"{next(iter(tables.values())).root}-{uuid.uuid4().hex[:12]}"
    # A task keeps a file open for each table. Otherwise it would have to hold and sort its rows by table first.
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, len(tables))
    try:
        df.write.partitionBy(column).parquet(staging)
    finally:
        spark.conf.set(setting, before)
    fs, top, jvm = _fs(spark, staging)
    for name, table in tables.items():
        part = jvm.org.apache.hadoop.fs.Path(top, f"{column}={name}")
        if not fs.exists(part):
            table.write(spark.createDataFrame([], df.drop(column).schema))
            continue
        fs.create(jvm.org.apache.hadoop.fs.Path(part, "_SUCCESS")).close()
        # Folders of unfinished versions stay as they are.
        numbers = [int(v[2:]) for v in list_children(spark, table.root) if v.startswith("v=")]
        final = jvm.org.apache.hadoop.fs.Path(table._dir(max(numbers, default=-1) + 1))
        fs.mkdirs(final.getParent())
        if not fs.rename(part, final):
            raise RuntimeError(f"could not publish {final}")
    fs.delete(top, True)


class KeyedTable:
    """A table split into ``parts`` by a hash of ``keys``; an update rewrites only the parts it touches.

    Each version has a list of the folders that hold its parts, most of them
    written by earlier versions. The list is written last, so a version shows
    up whole or not at all.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], parts: int = 32):
        self.spark, self.root, self.keys, self.parts = spark, root.rstrip("/"), keys, parts
        self.lists = VersionedTable(spark, f"{self.root}/parts")

    def _part(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def _folder(self, version: int) -> str:
        return f"{self.root}/rows/v={version:08d}"

    def _read(self, folders: list, schema: str) -> DataFrame:
        kind = StructType.fromJson(json.loads(schema))
        if not folders:
            return self.spark.createDataFrame([], kind)
        return self.spark.read.schema(kind).parquet(*[f"{self._folder(v)}/key_part={p}" for p, v in folders])

    def _list(self, before: int | None = None) -> tuple[dict[int, int], str] | None:
        """({part: version that wrote it}, schema) of the newest version, or the newest below ``before``."""
        found = self.lists.read(before=before)
        if found is None:
            return None
        rows = found.collect()
        return {r["part"]: r["version"] for r in rows if r["part"] >= 0}, rows[0]["schema"]

    def current_version(self) -> int | None:
        return self.lists.current_version()

    def read(self) -> DataFrame | None:
        """All rows of the newest version, or None before the first."""
        found = self._list()
        return None if found is None else self._read(sorted(found[0].items()), found[1])

    def update(self, changes: DataFrame, merge, version: int | None = None) -> DataFrame:
        """Replace the parts that hold keys of ``changes`` by ``merge(stored rows of these parts, changes)``.

        The stored rows are None before the first version. ``merge`` must
        return every row of those parts that is to stay. Replaying a version
        number starts from the versions below it. Returns the replaced parts as read back.
        """
        if version is None:
            current = self.current_version()
            version = 0 if current is None else current + 1
        touched = {r[0] for r in changes.select(self._part()).distinct().collect()}
        before = self._list(version)
        held = before[0] if before else {}
        previous = self._read([(p, v) for p, v in sorted(held.items()) if p in touched], before[1]) if before else None
        new = merge(previous, changes)
        schema = before[1] if before else new.schema.json()
        (new.withColumn("key_part", self._part()).repartition("key_part")
         .write.mode("overwrite").partitionBy("key_part").parquet(self._folder(version)))
        written = [int(name.partition("=")[2]) for name in list_children(self.spark, self._folder(version))
                   if name.startswith("key_part=")]
        held = {p: v for p, v in held.items() if p not in touched} | {p: version for p in written}
        self.lists.write(self.spark.createDataFrame(
            [(p, v, schema) for p, v in [(-1, version), *sorted(held.items())]],
            "part int, version long, schema string").coalesce(1), version)
        return self._read([(p, version) for p in written], schema)


class StageTables:
    """The named result tables of one data folder, each replaced as a whole by its latest run.

    A new run writes beside the stored table and takes its place only once
    complete, so readers always find a whole table, also while a run is under
    way or after one has stopped. Earlier versions stay until they are removed
    by whoever keeps the storage.
    """

    def __init__(self, spark: SparkSession, data_folder: str, root: str | None = None):
        self.spark = spark
        mark = hashlib.sha256(data_folder.rstrip("/").encode()).hexdigest()[:12]
        self.root = root or f"{checkpoint_root(spark)}/stages/{mark}"

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as table ``name`` in place of its last version, and return it as read back."""
        return self.table(name).write(df)

    def read(self, name: str) -> DataFrame | None:
        """The stored table, or None if no run has completed it."""
        return self.table(name).read()


class AppendLog:
    """Append-only rows kept as ``batch=NNNNNNNN`` folders; only committed batches are read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, batch: int) -> str:
        return f"{self.root}/batch={batch:08d}"

    def batches(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith("batch="):
                b = int(name[6:])
                if committed(self.spark, self._dir(b)):
                    out.append(b)
        return sorted(out)

    def read(self, schema=None, before: int | None = None, after: int | None = None) -> DataFrame | None:
        """Rows of the committed batches (only those numbered below ``before`` and above ``after`` if given)."""
        paths = [self._dir(b) for b in self.batches()
                 if (before is None or b < before) and (after is None or b > after)]
        if not paths:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def append(self, df: DataFrame, batch: int | None = None) -> int:
        if batch is None:
            b = self.batches()
            batch = (b[-1] + 1) if b else 0
        df.write.mode("overwrite").parquet(self._dir(batch))
        return batch


def publish(spark: SparkSession, df: DataFrame, final_dir: str, staging_root: str) -> DataFrame:
    """Write ``df`` to a private staging folder, then rename it to ``final_dir``.

    Readers see either no table or the whole table: the rename happens only
    after Spark committed every task. Returns the published table re-read.
    """
    fs, final, jvm = _fs(spark, final_dir)
    staging = f"{staging_root.rstrip('/')}/{final.getName()}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(staging)
    fs.mkdirs(final.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), final):
        raise RuntimeError(f"could not publish {final_dir}")
    return spark.read.parquet(final_dir)
