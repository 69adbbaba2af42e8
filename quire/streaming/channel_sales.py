"""Running daily sales per product and territory from the royalty feeds as streams.

The three feeds are read as file streams and unioned into one stateful
aggregate keyed by (channel, product, sale_date, territory). There is no
watermark: late rows of any age update their own day, so the state holds one
row per key, the size of the result table itself (use the RocksDB state store
provider at scale). In update mode each batch emits the new running totals of
the keys it changed; ``foreachBatch`` upserts them into a sink partitioned by
sale_date: only the touched days are read, merged (old rows of unchanged keys kept,
changed keys replaced) through a copy in the shared checkpoint folder, and replaced.
A replayed batch carries the same totals, so replays change nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quire.config import DEFAULT, EBOOK, KENP, PAPERBACK, Settings
from quire.functions.exprs import money, territory_of
from quire.functions.materialize import working_path
from quire.sources.schemas import EBOOK_DAILY, KENP_DAILY, PAPERBACK_DAILY
from quire.sources.sinks import replace_days

KEYS = ["channel", "product", "sale_date", "territory"]
SINK_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("territory", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("royalty", T.DecimalType(18, 6)),
        T.StructField("sale_date", T.DateType()),
    ]
)

FEEDS = {
    EBOOK: (EBOOK_DAILY, "asin", "royalty_date", "net_units_sold"),
    KENP: (KENP_DAILY, "asin", "read_date", "kenp"),
    PAPERBACK: (PAPERBACK_DAILY, "isbn", "royalty_date", "net_units_sold"),
}


def read_feed_stream(spark: SparkSession, channel: str, path: str, settings: Settings, max_files_per_trigger: int | None) -> DataFrame:
    schema, product, date_col, units = FEEDS[channel]
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path)
    return df.select(
        F.lit(channel).alias("channel"),
        F.col(product).cast("string").alias("product"),
        F.col(date_col).alias("sale_date"),
        territory_of("marketplace", settings).alias("territory"),
        F.col(units).alias("units"),
        F.col("royalty_gbp").alias("royalty"),
    )


def running_totals(feeds: DataFrame) -> DataFrame:
    return feeds.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("units").alias("units"), money(F.sum("royalty")).alias("royalty")
    )


def _read_sink(spark: SparkSession, sink_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(SINK_SCHEMA).parquet(sink_path)
    except AnalysisException:
        return None


def _stored(spark: SparkSession, rows: DataFrame) -> DataFrame:
    path = working_path(spark, "channel-sales")
    rows.write.parquet(path)
    return spark.read.schema(SINK_SCHEMA).parquet(path)


def upsert_days(spark: SparkSession, changed: DataFrame, sink_path: str) -> None:
    """Replaces the changed keys' totals in the sink, keeping other keys of the touched days."""
    # The batch is used several times, and its state must be updated only once.
    changed = merged = _stored(spark, changed.select(*SINK_SCHEMA.names))
    current = _read_sink(spark, sink_path)
    if current is not None:
        # At most one for each calendar day; as literals, they keep the folders of other days unread.
        days = [row.sale_date for row in changed.select("sale_date").distinct().collect()]
        kept = current.where(F.col("sale_date").isin(days)).join(changed.select(*KEYS), KEYS, "left_anti")
        merged = _stored(spark, kept.unionByName(changed))
    replace_days(merged, sink_path, "sale_date")


def streaming_channel_sales(
    spark: SparkSession,
    landing: dict[str, str],
    sink_path: str,
    checkpoint_path: str,
    settings: Settings = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the stream over ``landing`` (channel -> folder); processes what has arrived and stops."""
    streams = [read_feed_stream(spark, ch, path, settings, max_files_per_trigger) for ch, path in landing.items()]
    feeds = streams[0]
    for s in streams[1:]:
        feeds = feeds.unionByName(s)

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_days(spark, batch, sink_path)

    return (
        running_totals(feeds)
        .writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
