"""A session-scoped handle on one set of source tables and its derived facts.

Many reports read the same fact.  A :class:`Workspace` builds it once and
cuts its lineage: the fact is written as Parquet, partitioned by order year,
to the cluster's shared checkpoint folder (``spark.checkpoint.dir``) and read
back, so every report scans only the columns (and, for dated windows, the
years) it needs, and a lost executor never forces the
seven-table join to be recomputed.  When the session names no shared folder
the fact is persisted instead (memory and disk, rebuilt from lineage if an
executor is lost).
"""

from __future__ import annotations

import threading
import uuid
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from orderlens.config import shared_dir
from orderlens.plans.fact import current_orders, sales_fact, sales_fact_product_supplier
from orderlens.sources.tables import SalesTables, load_tables, source_state


def materialize(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    ``partition_by`` lays the copy out in one folder per value, so filters on
    those columns skip whole folders.  Falls back to ``persist`` when no
    shared folder is configured.
    """
    root = shared_dir(spark)
    if not root:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{root.rstrip('/')}/orderlens-{name}-{uuid.uuid4().hex}"
    if partition_by:
        # A task writes to several folders at once instead of sorting its rows by folder, which spills where tasks are large.
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "24")
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    # Partition columns come back last; restore the original column order.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


class Workspace:
    """Source tables plus lazily materialised derived tables."""

    def __init__(self, spark: SparkSession, tables: SalesTables, materialize_facts: bool = True):
        self.spark = spark
        self.tables = tables
        self.materialize_facts = materialize_facts
        self._lock = threading.Lock()
        self._built: dict[str, DataFrame] = {}
        self.state = None

    @classmethod
    def from_path(cls, spark: SparkSession, root: str, **kwargs) -> "Workspace":
        return cls(spark, load_tables(spark, root), **kwargs)

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        # Facts are stored by order year: reports over trailing windows then
        # read only the years they need.
        return materialize(self.spark, df, name, ["year"]) if self.materialize_facts else df

    @cached_property
    def current_orders(self) -> DataFrame:
        """Latest version of each order (lazy; cheap to recompute)."""
        return current_orders(self.tables.sales_orders)

    def _once(self, name: str, build) -> DataFrame:
        """The stored result of ``build``, also under concurrent calls."""
        with self._lock:
            if name not in self._built:
                self._built[name] = self._store(build(self.tables), name)
            return self._built[name]

    @property
    def fact(self) -> DataFrame:
        """The sales fact, built once."""
        return self._once("sales_fact", sales_fact)

    @property
    def fact_product_supplier(self) -> DataFrame:
        """The sales fact with suppliers through products, built once."""
        return self._once("sales_fact_product_supplier", sales_fact_product_supplier)


_WORKSPACES: dict[tuple[int, str], Workspace] = {}
_REGISTRY_LOCK = threading.Lock()


def workspace(spark: SparkSession, root: str, current: bool = False) -> Workspace:
    """The workspace for tables under ``root`` in this session (created once).

    With ``current`` the source files are listed again, and a new workspace
    takes the old one's place if any was added, removed or changed.
    """
    key = (id(spark), root)
    state = source_state(spark, root) if current or key not in _WORKSPACES else None
    with _REGISTRY_LOCK:
        ws = _WORKSPACES.get(key)
        if ws is None or ws.spark is not spark or current and ws.state != state:
            ws = Workspace.from_path(spark, root)
            ws.state = state
            _WORKSPACES[key] = ws
        return ws
