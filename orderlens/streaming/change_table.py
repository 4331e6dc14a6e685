"""A keyed table that only ever grows: each batch appends its changes, and reading finds each key's present rows.

A batch therefore writes the rows it changes and nothing else, however large
the table is.  Layout under ``location``:

* ``changes/batch=<n>/attempt=<id>/<part>/``: what batch ``n`` appended, in
  one folder for each hash bucket of the key (or each key, see below);
* ``commits``: names the attempt of every batch that was written in full.

An attempt without a commit, left by a stop, is never read.  Batches come in
increasing order, so a replayed batch does nothing.  No stored file is ever
changed or deleted.  Once many small batches slow reading down,
:meth:`ChangeTable.compact` writes the present rows to a new table, which
takes over; the old folder can go when nobody reads it any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from orderlens.operators.latest import latest_version

BUCKET = "bucket"

#: Most keys that :func:`newest_batch` sends to every executor.
LOOKED_UP = 2_000_000


def newest_batch(key: str) -> Callable[[DataFrame], DataFrame]:
    """A key's present rows are those of the last batch that changed it."""

    def resolve(history: DataFrame) -> DataFrame:
        # Few keys change in more than one batch, so these are looked up and the rows stay where they are.
        again = history.groupBy(key).agg(F.max("batch").alias("last_batch"), F.min("batch").alias("first_batch")).where("first_batch < last_batch")
        again = again.select(F.col(key).alias("changed_key"), "last_batch")
        few = again.limit(LOOKED_UP + 1).count() <= LOOKED_UP
        again = F.broadcast(again) if few else again.hint("shuffle_hash")
        found = history.join(again, F.col(key).eqNullSafe(F.col("changed_key")), "left")
        return found.where("last_batch IS NULL OR batch = last_batch").drop("changed_key", "last_batch")

    return resolve


def newest_version(key: str, version: str) -> Callable[[DataFrame], DataFrame]:
    """A key's present row is the one with the greatest ``version``, whenever it came."""
    return lambda history: latest_version(history, key, version)


def all_rows(history: DataFrame) -> DataFrame:
    """Every row ever appended counts."""
    return history


class ChangeTable:
    """Rows of ``schema`` by ``key``; ``resolve`` gives the present rows of a table's history.

    With ``buckets`` of None there is a folder for each key, which suits keys
    such as days, of which there are few.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, key: str, resolve: Callable[[DataFrame], DataFrame], buckets: int | None = 64
    ):
        self.spark, self.location, self.schema = spark, location.rstrip("/"), schema
        self.key, self.resolve, self.buckets = key, resolve, buckets
        self.part = BUCKET if buckets else key

    def _parted(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")) if self.buckets else df

    def _read(self, kind: str, folder: str, schema: StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).format(kind).load(f"{self.location}/{folder}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _commits(self) -> DataFrame:
        return self._read("json", "commits", StructType([StructField("batch", LongType()), StructField("attempt", StringType())]))

    def last_batch(self) -> int:
        """The last batch that was appended; -1 before the first."""
        last = self._commits().agg(F.max("batch")).first()[0]
        return -1 if last is None else last

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append the changes of one batch, unless it was appended before."""
        if self.last_batch() >= batch_id:
            return
        attempt = uuid.uuid4().hex
        # A few large files for each part; large parts are split and small ones share a task.
        rows = self._parted(rows.select(*self.schema.fieldNames())).hint("rebalance", self.part)
        rows.write.partitionBy(self.part).parquet(f"{self.location}/changes/batch={batch_id}/attempt={attempt}")
        self._commit(batch_id, attempt)

    def _commit(self, batch_id: int, attempt: str) -> None:
        self.spark.createDataFrame([(batch_id, attempt)], "batch long, attempt string").coalesce(1).write.mode("append").json(f"{self.location}/commits")

    def history(self, keys: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """All appended rows with their ``batch``; only those of ``keys``, and of earlier batches than ``before``."""
        fields = [*self.schema.fields, StructField("batch", LongType()), StructField("attempt", StringType())]
        rows = self._read("parquet", "changes", StructType(fields + [StructField(BUCKET, IntegerType())] if self.buckets else fields))
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        if keys is not None:
            # At most one value for each folder of a batch; the scan then skips all other folders.
            parts = [r[0] for r in self._parted(keys.select(self.key)).select(self.part).distinct().collect()]
            rows = rows.where(F.col(self.part).isin(parts))
            if self.buckets:
                rows = rows.join(keys.select(self.key).distinct(), self.key, "left_semi")
        return rows.join(F.broadcast(self._commits()), ["batch", "attempt"], "left_semi").select(*self.schema.fieldNames(), "batch")

    def batch(self, batch_id: int) -> DataFrame:
        """What one batch appended."""
        return self.history().where(F.col("batch") == batch_id).select(*self.schema.fieldNames())

    def rows(self, keys: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """The present rows, or those as of the batch ``before``."""
        return self.resolve(self.history(keys, before)).select(*self.schema.fieldNames())

    def compact(self, location: str) -> "ChangeTable":
        """A new table at ``location`` with only the present rows, ready for the next batch."""
        table = ChangeTable(self.spark, location, self.schema, self.key, self.resolve, self.buckets)
        table.append(self.last_batch(), self.rows())
        return table
