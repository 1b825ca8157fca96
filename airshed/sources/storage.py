"""Where jobs write, and how tables are replaced without deleting anything.

Jobs write to shared storage only.  The root is, in order: the ``airshed.output.dir``
session setting, the checkpoint folder the cluster names in ``spark.checkpoint.dir``,
or, when neither is set (a laptop or a test), a folder under the SQL warehouse.

A *table* is a folder of immutable versions.  Replacing a table in full writes a new
version folder and then a commit marker; readers take the newest committed version.  A
job that stops half-way leaves an uncommitted folder that no reader sees, a rerun
writes a new version with identical rows, and no earlier data is ever deleted or
overwritten, so a blocked publication leaves the published version untouched.
"""

from __future__ import annotations

import json
import time
import uuid
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OUTPUT_SETTING = "airshed.output.dir"
_VERSIONS = "_versions"
_COMMITTED = "_committed"
_GROUP = "_group"


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; one under the warehouse is set only when the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or f"{_warehouse(spark)}/_airshed_checkpoints"
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def output_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their runs."""
    configured = spark.conf.get(OUTPUT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/airshed_output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` on shared storage."""
    return f"{output_root(spark)}/{job}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


# --- file system helpers -------------------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def fs_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the cluster file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def fs_size(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path`` (a file or a folder)."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def fs_list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def fs_create_marker(spark: SparkSession, path: str, text: str = "") -> bool:
    """Create a small file if it is absent.  Returns False when it already existed.

    The content goes to a uniquely named file first and is renamed into place, so a
    reader never sees a half-written marker.
    """
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        return False
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.inprogress")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return bool(fs.rename(tmp, hpath))


def fs_read_small(spark: SparkSession, path: str) -> str | None:
    """The text of a small marker file, or None when absent."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


# --- versioned tables ----------------------------------------------------------------


def write_fresh(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write ``df`` to a folder that must not exist yet."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def publish(df: DataFrame, table: str, partition_by: list[str] | None = None, note: dict | None = None) -> str:
    """Replace table ``table`` in full by a new committed version; returns its folder."""
    spark = df.sparkSession
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
    folder = f"{table}/{_VERSIONS}/{version}"
    write_fresh(df, folder, partition_by)
    # Stated, because a version without rows may hold no file to infer it from.
    fs_create_marker(spark, f"{table}/{_COMMITTED}/{version}", json.dumps({**(note or {}), "schema": df.schema.json()}))
    return folder


def current_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest committed version of ``table``, or None."""
    names = [n for n in fs_list_names(spark, f"{table}/{_COMMITTED}") if not n.endswith(".inprogress")]
    return f"{table}/{_VERSIONS}/{names[-1]}" if names else None


def _note(spark: SparkSession, table: str, folder: str) -> dict:
    return json.loads(fs_read_small(spark, f"{table}/{_COMMITTED}/{folder.rsplit('/', 1)[1]}") or "{}")


def read_current(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame | None:
    """The newest committed version of ``table``, or None before the first commit."""
    folder = current_version(spark, table)
    if not folder:
        return None
    note = _note(spark, table, folder)
    reader = spark.read.format(fmt)
    return (reader.schema(StructType.fromJson(json.loads(note["schema"]))) if "schema" in note else reader).load(folder)


def replace_table(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as the new content of ``table`` and return the published rows.

    The returned frame reads the written files, so later stages start from storage
    instead of recomputing ``df``.
    """
    folder = publish(df, table, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _group_of(value, groups: int):
    return F.pmod(F.xxhash64(value), F.lit(groups)).cast("int")


#: Rows that one task sorts and writes.
ROWS_PER_TASK = 2_000_000


def publish_grouped(df: DataFrame, table: str, key: str, groups: int = 64, spread: Column | None = None) -> str:
    """Replace ``table`` by ``df``, laid out so that a lookup by ``key`` opens one group of files.

    Keys are dealt to ``groups`` folders by hash, and each file is sorted by key, so readers skip the
    row groups of other keys.  The rows of every group are counted first: a folder with many of them
    is written by as many tasks as can sort them in memory.  Rows that agree in key and ``spread``
    (by default in all columns) stay in one task.
    """
    dealt = df.withColumn(_GROUP, _group_of(key, groups))
    counts = {r[_GROUP]: r["count"] for r in dealt.groupBy(_GROUP).count().collect()}
    tasks = [max(1, -(-counts.get(group, 0) // ROWS_PER_TASK)) for group in range(groups)]
    first = list(accumulate(tasks, initial=0))
    place = F.pmod(F.xxhash64(key, spread) if spread is not None else F.xxhash64(*df.columns), F.get(F.lit(tasks), F.col(_GROUP)))
    dealt = dealt.repartitionById(first[-1], (F.get(F.lit(first), F.col(_GROUP)) + place).cast("int"))
    return publish(dealt.sortWithinPartitions(_GROUP, key), table, [_GROUP], {"groups": groups})


def read_grouped(spark: SparkSession, table: str, key: str, value) -> DataFrame | None:
    """The rows of ``table`` whose ``key`` is ``value``, read from that key's group alone; None before the first commit."""
    folder = current_version(spark, table)
    if not folder:
        return None
    groups = _note(spark, table, folder)["groups"]
    return read_current(spark, table).where((F.col(_GROUP) == _group_of(F.lit(value), groups)) & (F.col(key) == value)).drop(_GROUP)


def write_json_record(df: DataFrame, table: str) -> str:
    """Publish a one-row frame as one JSON document: nulls written out, ISO dates."""
    spark = df.sparkSession
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
    folder = f"{table}/{_VERSIONS}/{version}"
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .json(folder)
    )
    fs_create_marker(spark, f"{table}/{_COMMITTED}/{version}", "{}")
    return folder
