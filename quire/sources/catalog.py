"""Readers for the raw feeds.

A ``Sources`` object names where the six raw tables live and reads each one
lazily with its declared schema, so a job that needs two tables scans two.
Tables are either Parquet folders/files under one location or catalog tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.schemas import DATE_COLUMNS, RAW_TABLES


def _table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def scan_table(
    spark: SparkSession,
    location: str,
    table: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    columns: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one raw table with its declared schema and an optional date range.

    The range is inclusive and is written against the raw column, so Parquet
    row-group statistics prune it at the scan.
    """
    schema = RAW_TABLES[table]
    if fmt == "table":
        df = spark.table(f"{location}.{table}")
    else:
        df = spark.read.schema(schema).format(fmt).load(_table_path(location, table))
    if start is not None or end is not None:
        df = df.where(date_range_filter(df, DATE_COLUMNS[table], start, end))
    if columns:
        df = df.select(*columns)
    return df


def date_range_filter(df: DataFrame, column: str, start: dt.date | None, end: dt.date | None) -> Column:
    """Inclusive day range on a date or timestamp column, kept pushdown-friendly."""
    col = F.col(column)
    is_ts = dict(df.dtypes)[column].startswith("timestamp")
    cond = F.lit(True)
    if start is not None:
        lo = F.lit(dt.datetime.combine(start, dt.time())) if is_ts else F.lit(start)
        cond = cond & (col >= lo)
    if end is not None:
        if is_ts:
            cond = cond & (col < F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())))
        else:
            cond = cond & (col <= F.lit(end))
    return cond


@dataclass
class Sources:
    """The six raw feeds of the publisher, read on first use."""

    spark: SparkSession
    location: str
    fmt: str = "parquet"
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return scan_table(self.spark, self.location, name, fmt=self.fmt)

    @property
    def editions(self) -> DataFrame:
        return self.table("editions")

    @property
    def ebook_daily(self) -> DataFrame:
        return self.table("ebook_daily")

    @property
    def kenp_daily(self) -> DataFrame:
        return self.table("kenp_daily")

    @property
    def paperback_daily(self) -> DataFrame:
        return self.table("paperback_daily")

    @property
    def monthly_royalties(self) -> DataFrame:
        return self.table("monthly_royalties")

    @property
    def ad_rows(self) -> DataFrame:
        return self.table("ad_rows")

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """A copy in which one table is replaced by a given DataFrame."""
        return Sources(self.spark, self.location, self.fmt, {**self.overrides, name: df})


def read_sources(spark: SparkSession, location: str, fmt: str = "parquet") -> Sources:
    return Sources(spark, location, fmt)
