"""Ids of the messages that a subscription has delivered, kept for good."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.timing import utc_date
from moodstream.sinks.published import BATCH_COLUMN, create_published, insert

UNDATED = "1970-01-01"


class SeenMessages:
    """A table of message ids by day of publishing.

    A redelivery repeats its message's publish time, so a micro-batch is compared with the
    ids of its own days only, and a message is recognised however late it comes again.
    ``sinks.results.compact_days`` keeps the table's files few.
    """

    def __init__(self, spark: SparkSession, table: str, id_col: str = "message_id", time_col: str = "publish_time"):
        self.table = create_published(spark, table, "message_id STRING, event_date DATE", ["event_date"])
        self.id_col, self.time_col = id_col, time_col

    def _day(self) -> Column:
        return F.coalesce(utc_date(F.col(self.time_col)), F.lit(UNDATED).cast("date"))

    def first_deliveries(self, batch: DataFrame, write: str) -> DataFrame:
        """One row per message of ``batch`` that no other write has brought; remembers them as those of ``write``.

        A replay of the write finds the same messages new again. Rows without an id stay.
        """
        days = [r[0] for r in batch.select(self._day()).distinct().collect()]
        seen = batch.sparkSession.table(self.table).where(F.col("event_date").isin(days) & (F.col(BATCH_COLUMN) != write))
        named = batch.where(F.col(self.id_col).isNotNull()).dropDuplicates([self.id_col])
        new = named.join(seen.select(F.col("message_id").alias(self.id_col)), self.id_col, "left_anti")
        insert(new.select(F.col(self.id_col).alias("message_id"), self._day().alias("event_date")).coalesce(1), self.table, write)
        return new.select(*batch.columns).unionByName(batch.where(F.col(self.id_col).isNull()))
