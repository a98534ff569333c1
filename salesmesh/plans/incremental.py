"""Incremental silver maintenance: merges by order id and month backfills.

Both rewrite only the year-month partitions that hold changed rows; every
other partition keeps its files.  The new rows are stored once in a fresh
folder before the months they touch are looked up.  Those months (at most one
per folder of the table) become a plain filter, so that only they are read.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmesh.plans.refresh import PARTITION_COLUMNS
from salesmesh.plans.silver import silver_rows
from salesmesh.schema import SILVER_COLUMNS, SILVER_SCHEMA
from salesmesh.sources.tables import (
    append_table,
    create_empty_table,
    in_partitions,
    overwrite_table,
    partition_values,
    read_table,
    replace_partitions,
    table_state,
)


def _stored_once(rows: DataFrame, silver_path: str) -> DataFrame:
    staged = f"{silver_path}.staged-{uuid.uuid4().hex}"
    overwrite_table(rows, staged)
    return read_table(rows.sparkSession, staged)


def _months(*tables: DataFrame) -> set[tuple]:
    return set().union(*(partition_values(t, PARTITION_COLUMNS) for t in tables))


def upsert_silver(new_lines: DataFrame, silver_path: str) -> None:
    """Merge newly landed order lines into stored silver by ``order_id``.

    New lines pass the required-field and cleaning rules and are reduced to
    one survivor per order id; a survivor replaces the stored row with its
    order id, or is inserted; unmatched stored rows stay; nothing is deleted.
    """
    source = _stored_once(silver_rows(new_lines).select(*SILVER_COLUMNS), silver_path)
    target = read_table(new_lines.sparkSession, silver_path)
    ids = source.select("order_id")
    affected = _months(source, target.join(ids, "order_id", "left_semi"))
    kept = target.where(in_partitions(target, PARTITION_COLUMNS, affected)).join(ids, "order_id", "left_anti")
    replace_partitions(kept.unionByName(source), silver_path, affected)


def backfill_silver_months(all_lines: DataFrame, new_lines: DataFrame, silver_path: str) -> None:
    """Recompute silver over all lines and overwrite only the months touched by ``new_lines``.

    A month is touched when it holds, before or after, an order id that
    occurs in ``new_lines``; the result equals a full rebuild.
    """
    rebuilt = _stored_once(silver_rows(all_lines).select(*SILVER_COLUMNS), silver_path)
    target = read_table(new_lines.sparkSession, silver_path)
    ids = new_lines.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    affected = _months(*(t.join(ids, "order_id", "left_semi") for t in (target, rebuilt)))
    replace_partitions(rebuilt.where(in_partitions(rebuilt, PARTITION_COLUMNS, affected)), silver_path, affected)


PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("landing_date", T.DateType()),
        T.StructField("merged_at", T.TimestampType()),
    ]
)


def replay_by_landing_day(lines: DataFrame, silver_path: str, progress_path: str) -> list[_dt.date]:
    """Catch silver up one landing day at a time, oldest first, resumable.

    After each day's merge its date is appended to the progress table; a
    restarted run skips every recorded day.  Returns the days merged by this
    run.  Only the sorted list of distinct landing days reaches the driver.
    """
    spark = lines.sparkSession
    if table_state(spark, silver_path) is None:
        create_empty_table(spark, silver_path, SILVER_SCHEMA, partition_by=PARTITION_COLUMNS)
    if table_state(spark, progress_path) is None:
        create_empty_table(spark, progress_path, PROGRESS_SCHEMA)
    done = read_table(spark, progress_path).agg(F.max("landing_date")).first()[0]
    day = F.to_date("landed_at")
    pending = lines.select(day.alias("d")).distinct()
    if done is not None:
        pending = pending.where(F.col("d") > F.lit(done))
    merged = []
    for (d,) in pending.orderBy("d").collect():
        upsert_silver(lines.where(day == F.lit(d)), silver_path)
        append_table(
            spark.createDataFrame([(d, _dt.datetime.now(_dt.timezone.utc))], PROGRESS_SCHEMA), progress_path
        )
        merged.append(d)
    return merged
