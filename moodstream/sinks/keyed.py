"""Small keyed tables kept current by streams (dashboards, running totals)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.sinks.results import materialize


def create_keyed_table(spark: SparkSession, name: str, ddl: str, partition: str) -> str:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet "
              f"OPTIONS ('partitionOverwriteMode' = 'dynamic') PARTITIONED BY ({partition})")
    return name


def merge_by_key(updates: DataFrame, name: str, key: list[str], partition: str) -> None:
    """Upsert ``updates`` into ``name`` by ``key``.

    Only the partitions the updates touch are read and rewritten: their
    current rows minus the updated keys, plus the updates. The merged rows are
    checkpointed before the partitions are overwritten, so the job never
    reads what it is replacing. Rerunning with the same updates changes nothing.
    """
    spark = updates.sparkSession
    table = spark.table(name)
    cols = table.columns
    touched = updates.select(partition).distinct()
    current = table.join(touched, table[partition].eqNullSafe(touched[partition]), "left_semi")
    kept = current.join(updates.select(*key), key, "left_anti")
    merged = materialize(kept.select(*cols).unionByName(updates.select(*cols)))
    merged.write.mode("overwrite").insertInto(name)


def replace_partitions(updates: DataFrame, name: str) -> None:
    """Overwrite the partitions present in ``updates`` (one row per partition
    tables such as running daily totals)."""
    cols = updates.sparkSession.table(name).columns
    updates.select(*cols).write.mode("overwrite").insertInto(name)

