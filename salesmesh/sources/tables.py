"""Stored tables addressed by path.

``format="delta"`` passes straight through to Delta Lake where its package is
installed.  The default, ``format="parquet"``, adds the guards plain Parquet
lacks, by one rule: stored files never change, and a small *pointer* file says
which folders hold the table now.

* **All-or-nothing writes.**  Spark writes new rows into a folder of their own
  inside the table's.  They become visible when a pointer that names the folder
  is created.  A failed or stopped write never touches what readers see, and a
  retry simply writes again.  Only the newest pointer is read; it is created
  only if absent, so of two writers at once one is refused.
* **Partition replacement.**  The pointer lists the partition folders in use,
  so replacing a month swaps its folder for a new one and leaves all others.
* **No self-overwrite.**  An overwrite whose input reads the table is refused.
* **Schema checks.**  An append whose column names or types differ from the
  table's is refused before anything is written.
* **Declared schema on read.**  The pointer holds the schema, so partition
  columns keep their declared types and position when read back.

Folders no longer in use are left in place, not deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTERS = "_current"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for NULL


class TableError(RuntimeError):
    """A refused or failed table operation; the table is unchanged."""


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def _commit(spark: SparkSession, path: str, version: int, df: DataFrame, keys: list[str], folders: dict) -> None:
    """Make ``folders`` the table's contents, unless another writer was first."""
    fs, target, _ = _jvm_fs(spark, f"{path}/{POINTERS}/{version:020d}.json")
    try:
        out = fs.create(target, False)
    except Exception as exc:
        raise TableError(f"concurrent write to {path} (version {version})") from exc
    pointer = {"schema": df.schema.jsonValue(), "partition_by": keys, "folders": folders}
    out.write(bytearray(json.dumps(pointer).encode("utf-8")))
    out.close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path`` (none if it is absent)."""
    fs, hpath, _ = _jvm_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def _small_text(spark: SparkSession, path: str) -> str:
    """The text of one small file, read without a Spark job."""
    fs, hpath, jvm = _jvm_fs(spark, path)
    source = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def table_state(spark: SparkSession, path: str) -> dict | None:
    """Schema, partition columns and folders of a stored table, or None if there is none.

    ``folders`` maps each folder in use to its partition folders in use, or to None for all.
    """
    versions = [name for name in list_children(spark, f"{path}/{POINTERS}") if name.endswith(".json")]
    if not versions:
        return None
    newest = max(versions)
    pointer = json.loads(_small_text(spark, f"{path}/{POINTERS}/{newest}"))
    return pointer | {"version": int(newest.removesuffix(".json")), "schema": T.StructType.fromJson(pointer["schema"])}


def read_table(
    spark: SparkSession, path: str, format: str = "parquet", schema: T.StructType | None = None
) -> DataFrame:
    """The current contents of the table at ``path``, in its declared column order.

    A path holding no table raises an error.
    """
    if format != "parquet":
        reader = spark.read.format(format)
        return (reader.schema(schema) if schema else reader).load(path)
    state = table_state(spark, path)
    if state is None:
        raise TableError(f"no table at {path}")
    declared = schema or state["schema"]
    if state["partition_by"]:
        parts = [
            spark.read.schema(declared).option("basePath", f"{path}/{folder}").parquet(*(f"{path}/{folder}/{p}" for p in used or [""]))
            for folder, used in state["folders"].items()
        ]
    else:
        parts = [spark.read.schema(declared).parquet(*(f"{path}/{folder}" for folder in state["folders"]))]
    return reduce(DataFrame.unionByName, parts).select(*declared.fieldNames())


def _partition_folders(spark: SparkSession, folder: str, depth: int) -> dict[tuple, str]:
    """Partition folders such as ``year=2020/month=1`` inside ``folder``, by their values as texts."""
    found = {(): ""}
    for _ in range(depth):
        found = {
            (*values, None if text == NULL_PARTITION else unquote(text)): f"{parent}{name}/"
            for values, parent in found.items()
            for name in list_children(spark, f"{folder}/{parent}")
            for _, equals, text in [name.partition("=")]
            if equals
        }
    return found


def partition_values(df: DataFrame, keys: list[str]) -> set[tuple]:
    """The distinct partitions of ``df``'s rows, as texts: as many as the table has folders."""
    return {tuple(r) for r in df.select(*(F.col(k).cast("string") for k in keys)).distinct().collect()}


def in_partitions(df: DataFrame, keys: list[str], values: Collection[tuple]) -> Column:
    """Whether a row lies in one of these partitions, as a filter that prunes folders."""
    same = F.lit(False)
    for value in sorted(values, key=str):
        terms = (F.col(k).eqNullSafe(F.lit(v).cast(df.schema[k].dataType)) for k, v in zip(keys, value))
        same = same | reduce(Column.__and__, terms)
    return same


def _refuse_self_read(df: DataFrame, path: str) -> None:
    # the file system spells out scheme, host and folder, however the path was given
    spark = df.sparkSession
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    full = target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString()
    # an input may have millions of files, so their names stay in the JVM: sorted, those below a folder follow its name
    found = df._jdf.inputFiles()
    files = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, len(found))
    jvm.java.lang.System.arraycopy(found, 0, files, 0, len(found))
    jvm.java.util.Arrays.sort(files)
    for slashes in ("file:/", "file:///"):  # both name the same file
        root = re.sub("^file:/+", slashes, full).rstrip("/") + "/"
        after = -jvm.java.util.Arrays.binarySearch(files, root) - 1
        if after < len(files) and files[after].startswith(root):
            raise TableError(f"refusing to overwrite {path}: the input reads that table")


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def _write_batch(df: DataFrame, path: str, partition_by: list[str]) -> str:
    batch = f"batch-{uuid.uuid4().hex}"
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.partitionBy(*partition_by).parquet(f"{path}/{batch}")
    return batch


def overwrite_table(
    df: DataFrame, path: str, format: str = "parquet", partition_by: list[str] | None = None
) -> None:
    """Replace the table's whole contents with ``df``, all or nothing.

    With ``partition_by`` the rows are laid out by those columns; partitions
    absent from ``df`` disappear too.  The batch is rebalanced on the
    partition columns first, so each partition gets a few large files rather
    than one small file per task.
    """
    spark = df.sparkSession
    partition_by = list(partition_by or [])
    if format != "parquet":
        writer = df.write.format(format).mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.save(path)
        except Exception as exc:
            if "DATA_SOURCE_NOT_FOUND" in str(exc):
                raise TableError(f"table format {format!r} is not available in this session; nothing was written") from exc
            raise
        return
    _refuse_self_read(df, path)
    state = table_state(spark, path)
    batch = _write_batch(df, path, partition_by)
    _commit(spark, path, state["version"] + 1 if state else 0, df, partition_by, {batch: None})


def create_empty_table(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None
) -> None:
    """Create (or replace) a table with ``schema`` and no rows."""
    overwrite_table(spark.createDataFrame([], schema), path, partition_by=partition_by)


def append_table(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Add the rows of ``df`` to the table without deduplicating them.

    The names and types of ``df`` must equal the table's; otherwise nothing
    is written.  The appended rows become visible together, or not at all.
    """
    spark = df.sparkSession
    if format != "parquet":
        df.write.format(format).mode("append").save(path)
        return
    state = table_state(spark, path)
    if state is None:
        raise TableError(f"no table at {path} to append to")
    if not _same_columns(df.schema, state["schema"]):
        raise TableError(
            f"refusing to append to {path}: columns {df.schema.simpleString()} differ from "
            f"{state['schema'].simpleString()}"
        )
    batch = _write_batch(df, path, state["partition_by"])
    _commit(spark, path, state["version"] + 1, df, state["partition_by"], state["folders"] | {batch: None})


def replace_partitions(df: DataFrame, path: str, affected: Collection[tuple] = ()) -> None:
    """Replace the partitions present in ``df``, all or nothing; the others keep their files.

    ``affected`` names further partitions whose whole new contents are in
    ``df`` (see ``partition_values``): those without rows there disappear.
    ``df`` may read the table, since stored files are never changed.
    """
    spark = df.sparkSession
    state = table_state(spark, path)
    if state is None or not state["partition_by"]:
        raise TableError(f"{path} is not a partitioned table")
    if not _same_columns(df.schema, state["schema"]):
        raise TableError(f"refusing to write {path}: columns differ from the table's")
    keys = state["partition_by"]
    batch = _write_batch(df, path, keys)
    replaced = _partition_folders(spark, f"{path}/{batch}", len(keys)).keys() | set(affected)
    folders = {}
    for folder, used in state["folders"].items():
        stored = _partition_folders(spark, f"{path}/{folder}", len(keys))
        kept = sorted(p for values, p in stored.items() if values not in replaced and (used is None or p in used))
        if kept:
            folders[folder] = None if len(kept) == len(stored) else kept
    _commit(spark, path, state["version"] + 1, df, keys, folders | {batch: None})


def list_partitions(spark: SparkSession, path: str) -> DataFrame:
    """One row per partition of a partitioned table, with its row count."""
    state = table_state(spark, path)
    if state is None or not state["partition_by"]:
        raise TableError(f"{path} is not a partitioned table")
    keys = state["partition_by"]
    return read_table(spark, path).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
