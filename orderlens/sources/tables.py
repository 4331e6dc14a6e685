"""Loading the source tables.

A :class:`SalesTables` bundle is the single input of every job.  Tables are
read lazily; nothing is scanned until a report is written or collected, so
Catalyst prunes columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.schemas import FURTHER_SCHEMAS, SCHEMAS


@dataclass(frozen=True)
class SalesTables:
    """The seven source tables of the sales model."""

    sales_orders: DataFrame
    order_details: DataFrame
    products: DataFrame
    categories: DataFrame
    suppliers: DataFrame
    employees: DataFrame
    country_regions: DataFrame

    def replace(self, **changes: DataFrame) -> "SalesTables":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return SalesTables(**values)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema((SCHEMAS | FURTHER_SCHEMAS)[name]).parquet(table_path(root, name))


def source_state(spark: SparkSession, root: str) -> tuple:
    """Number, size and latest change of the source files under ``root``; it differs once any file is added or replaced."""
    files = spark.read.format("binaryFile").load([table_path(root, name) for name in SCHEMAS])
    return tuple(files.agg(F.count("*"), F.sum("length"), F.max("modificationTime"), F.sum(F.hash("path", "modificationTime"))).first())


def load_tables(spark: SparkSession, root: str) -> SalesTables:
    """Read all seven source tables stored as Parquet under ``root``."""
    return SalesTables(**{name: read_table(spark, root, name) for name in SCHEMAS})
