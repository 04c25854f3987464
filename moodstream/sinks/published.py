"""Partitioned tables whose partitions are replaced in one step.

Readers use a view. The rows lie in a table beside it, where every partition
belongs to one write. New partitions stay hidden until the view is redefined,
and the same step hides those they replace. A job that stops at any point
leaves each row readable exactly once; the next replacement removes what it
left. Plain writes may go on meanwhile; run one replacement at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "ingest_batch"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
HIDDEN = "hidden_partitions"

# A partition's values as text (None for null); the last one is its write.
Part = tuple[str | None, ...]


def files(name: str) -> str:
    """The table that holds the rows of the view ``name``."""
    return f"{name}_files"


def create_published(spark: SparkSession, name: str, ddl: str, partition_by: list[str]) -> str:
    """A table partitioned by ``partition_by`` and then by write, and its view."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {files(name)} ({ddl}, {BATCH_COLUMN} STRING) USING parquet "
              f"OPTIONS ('partitionOverwriteMode' = 'dynamic') PARTITIONED BY ({', '.join([*partition_by, BATCH_COLUMN])})")
    if not spark.catalog.tableExists(name):
        _show(spark, name)
    return name


def insert(rows: DataFrame, name: str, batch: str) -> None:
    """Add ``rows`` as write ``batch``, replacing what that write put into the same partitions before.

    Columns that ``rows`` lacks are null; those the table lacks are left out.
    """
    _arranged(rows, name, batch).write.mode("overwrite").insertInto(files(name))


def _arranged(rows: DataFrame, name: str, batch: str) -> DataFrame:
    fields = [f for f in rows.sparkSession.table(files(name)).schema if f.name != BATCH_COLUMN]
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields],
                       F.lit(batch).alias(BATCH_COLUMN))


def parts(spark: SparkSession, name: str) -> list[Part]:
    """The partitions that readers see, from the catalog alone."""
    hidden = _hidden(spark, name)
    return [p for p in _all_parts(spark, name) if p not in hidden["parts"] and p[-1] not in hidden["writes"]]


def _all_parts(spark: SparkSession, name: str) -> list[Part]:
    found = []
    for row in spark.sql(f"SHOW PARTITIONS {files(name)}").collect():
        values = [unquote(x.split("=", 1)[1]) for x in row[0].split("/")]
        found.append(tuple(None if v == NULL_PARTITION else v for v in values))
    return found


def rows_in(spark: SparkSession, name: str, some: Iterable[Part]) -> DataFrame:
    """The rows of these partitions; only their files are read."""
    return spark.table(files(name)).where(_among(spark, name, some))


def replace(spark: SparkSession, name: str, write: Callable[[str], Iterable[Part]]) -> None:
    """Put new rows in place of whole partitions.

    ``write(batch)`` inserts the rows as write ``batch``, which no reader sees yet, and returns
    the partitions that they replace.
    """
    drop_hidden(spark, name)
    batch = f"replaced-{uuid.uuid4().hex}"
    _show(spark, name, writes=[batch])
    gone = list(write(batch))
    _show(spark, name, parts=gone)
    drop_hidden(spark, name)


def replace_records(rows: DataFrame, name: str, key: list[str], records: DataFrame | None = None) -> None:
    """Put ``rows`` in place of all stored rows with the keys of ``records`` (of ``rows`` by default).

    Rows stored under other keys, or none, stay. Repeating a call changes nothing.
    """
    spark = rows.sparkSession

    def write(batch: str) -> list[Part]:
        seen = parts(spark, name)
        insert(rows, name, batch)
        new = rows_in(spark, name, [p for p in _all_parts(spark, name) if p[-1] == batch])
        keys = (new if records is None else records).select(*key)
        stored = rows_in(spark, name, seen).where(" AND ".join(f"{c} IS NOT NULL" for c in key))
        columns = _partition_columns(spark, name)
        found = stored.join(keys, key, "left_semi").select(*[F.col(c).cast("string") for c in columns]).distinct()
        touched = [tuple(r) for r in found.collect()]
        if touched:
            known = keys.distinct().withColumn("_known", F.lit(True))
            others = rows_in(spark, name, touched).join(known, key, "left").where("_known IS NULL")
            _arranged(others, name, batch).write.mode("append").insertInto(files(name))
        return touched

    replace(spark, name, write)


def drop_parts(spark: SparkSession, name: str, some: Iterable[Part], together: int = 500) -> None:
    """Drop partitions and their files, many in one statement."""
    columns = _partition_columns(spark, name)
    specs = ["PARTITION (" + ", ".join(f"{c} = {'NULL' if v is None else _text(v)}" for c, v in zip(columns, part)) + ")" for part in some]
    for k in range(0, len(specs), together):
        spark.sql(f"ALTER TABLE {files(name)} DROP IF EXISTS {', '.join(specs[k:k + together])}")


def drop_hidden(spark: SparkSession, name: str) -> None:
    """Remove replaced partitions, and new ones of a replacement that stopped before they were shown."""
    hidden = _hidden(spark, name)
    if hidden["parts"] or hidden["writes"]:
        drop_parts(spark, name, [p for p in _all_parts(spark, name) if p in hidden["parts"] or p[-1] in hidden["writes"]])
        _show(spark, name)


def _hidden(spark: SparkSession, name: str) -> dict[str, set]:
    found = json.loads(spark.sql(f"SHOW TBLPROPERTIES {name} ('{HIDDEN}')").first().value)
    return {"parts": {tuple(p) for p in found["parts"]}, "writes": set(found["writes"])}


def _show(spark: SparkSession, name: str, parts: Iterable[Part] = (), writes: Iterable[str] = ()) -> None:
    """Redefine the view: everything but these partitions and writes."""
    parts, writes = list(parts), list(writes)
    shown = ["true"]
    if parts:
        shown.append(f"NOT ({_among(spark, name, parts)})")
    if writes:
        shown.append(f"{BATCH_COLUMN} NOT IN ({', '.join(map(_text, writes))})")
    hidden = _text(json.dumps({"parts": parts, "writes": writes}))
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{HIDDEN}' = {hidden}) AS SELECT * FROM {files(name)} WHERE {' AND '.join(shown)}")


def _among(spark: SparkSession, name: str, some: Iterable[Part]) -> str:
    """A condition on the partition columns alone, so that other files are not opened."""
    value = ", ".join(f"coalesce(CAST({c} AS STRING), '')" for c in _partition_columns(spark, name))
    listed = ", ".join(_text("/".join(v or "" for v in part)) for part in some)
    return f"concat_ws('/', {value}) IN ({listed})" if listed else "false"


def _partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(files(name)) if c.isPartition]


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
