"""Reading corpus tables and mapping whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows of one call of a text function; long texts then cannot pile up in a worker.
ROWS_PER_CALL = 512


def read_corpus(spark: SparkSession, location: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a corpus table stored as ``<location>/<table>.parquet``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet").select(*columns)


def in_held_out_fold(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns labels from (false for a null id)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def map_texts(
    df: DataFrame, function: Callable[[list], Iterable[tuple]], schema: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Adds columns computed from whole texts, a batch at a time, without a shuffle.

    ``function`` gets a list of texts (str or None) and returns one tuple of new
    values (``schema``) for each. The ``keep`` columns pass through unchanged.
    """
    new = T.StructType.fromDDL(schema)
    kept = df.select(*keep)
    full = T.StructType([*kept.schema.fields, *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        added = to_arrow_schema(new)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_CALL):
                batch = whole.slice(start, ROWS_PER_CALL)
                rows = list(function(batch.column(0).to_pylist()))
                values = zip(*rows) if rows else [[] for _ in added]
                columns = [pa.array(v, type=f.type) for v, f in zip(values, added)]
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], names=full.names)

    return df.select(F.col(text).alias("_text"), *keep).mapInArrow(run, full)
