"""Structured Streaming ingestion of the line feed.

The feed folder is read as a stream of Parquet files with the fixed feed
schema.  The stream's checkpoint records which input files were consumed, and its
state which messages were seen, so every message counts exactly once, whatever the
batch sizes, stops and restarts.  Reports are computed from the message table
(cleaned lines, hourly windows) or from totals that the state keeps up to date
(revenue by country, customer RFM).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketry.functions.calendar import line_total
from basketry.operators.feed import first_copies
from basketry.sources.lines import FEED_SCHEMA, LINE_COLUMNS, nan_to_null


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def _stream_location(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """(folder, file-name filter) for a feed given as a folder or a single file."""
    trimmed = source.rstrip("/")
    folder, _, name = trimmed.rpartition("/")
    files = spark.read.schema(FEED_SCHEMA).parquet(source).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return folder or ".", name
    return source, None


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed (a folder of Parquet files, or one file) as a streaming
    DataFrame, NaN prices as NULL.  Files are consumed in arrival order."""
    folder, name = _stream_location(spark, source)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(folder)
    return raw.select(
        "EventId",
        "ArrivedAt",
        *[nan_to_null(F.col(c)).alias(c) if c == "UnitPrice" else F.col(c) for c in LINE_COLUMNS],
    )


def run_new_messages(
    spark: SparkSession,
    source: str,
    checkpoint_path: str,
    home: str,
    writer: Callable[[DataFrame], DataStreamWriter],
    max_files_per_trigger: int | None = None,
    partitions: int = 8,
) -> None:
    """Stream every file available in ``source`` and hand each message once to ``writer``.

    A micro-batch is first reduced to the earliest copy of each message.  A second
    stream, which remembers the EventIds seen, then takes up what is left before the
    next micro-batch starts.  So the earliest copy counts, no run reads history, and a
    micro-batch that is repeated after a stop adds nothing.  The second stream's files
    begin with ``home`` and belong to the result; ``checkpoint_path`` belongs to ``source``.
    """
    arrived, state = f"{home}-arrived", state_session(spark, partitions)

    def settle(batch: DataFrame, n: int) -> None:
        first_copies(batch).write.mode("overwrite").parquet(f"{arrived}/batch={n}")
        messages = state.readStream.schema(FEED_SCHEMA).parquet(arrived).select(*FEED_SCHEMA.names).dropDuplicates(["EventId"])
        taken = writer(messages).option("checkpointLocation", f"{home}-seen").trigger(availableNow=True)
        taken.start().awaitTermination()

    query = (
        feed_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(settle)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_feed_ingest(
    spark: SparkSession,
    source: str,
    messages_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume every file available in ``source`` into the message table, then stop.

    Each run processes what has arrived, and a later run resumes from the checkpoint.
    """
    table = lambda messages: messages.writeStream.format("parquet").option("path", messages_path)
    run_new_messages(spark, source, checkpoint_path, messages_path, table, max_files_per_trigger)


def read_messages(spark: SparkSession, messages_path: str) -> DataFrame:
    """The message table: EventId, ArrivedAt and the eight line columns."""
    return spark.read.parquet(messages_path)


def state_session(spark: SparkSession, partitions: int) -> SparkSession:
    """A session whose streams keep their state in ``partitions`` parts, on disk.

    Wall-clock times are read as UTC there, so every hour exists exactly once.  The
    number of parts is fixed when a checkpoint is made.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.session.timeZone", "UTC")
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    return session


HOURLY_SCHEMA = "WindowStart timestamp_ntz, WindowEnd timestamp_ntz, Lines bigint, Revenue double"


def start_hourly_revenue_stream(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint_path: str,
    lateness: str = "2 hours",
    available_now: bool = False,
    partitions: int = 8,
):
    """Continuously maintained hourly revenue windows over the feed.

    The event-time watermark trails the largest InvoiceDate seen by
    ``lateness`` and moves once per micro-batch; redelivered messages within that
    horizon are dropped by EventId, lines older than the watermark are left out,
    and each window is appended to ``out_path`` once the watermark passes its
    end.  Returns the running ``StreamingQuery``.
    """
    # Watermarks need a zoned timestamp; the window bounds are turned back afterwards.
    stream = (
        feed_stream(state_session(spark, partitions), source)
        .withColumn("__t", F.col("InvoiceDate").cast("timestamp"))
        .withWatermark("__t", lateness)
        .dropDuplicatesWithinWatermark(["EventId"])
    )
    windows = (
        stream.withColumn("__v", line_total())
        .groupBy(F.window("__t", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("Lines"), F.coalesce(F.sum("__v"), F.lit(0.0)).alias("Revenue"))
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("WindowStart"),
            F.col("w.end").cast("timestamp_ntz").alias("WindowEnd"),
            "Lines",
            "Revenue",
        )
    )
    writer = windows.writeStream.outputMode("append").format("parquet").option("path", out_path).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_revenue_by_arrival_day(spark: SparkSession, feed: DataFrame, base: str) -> DataFrame:
    """Closed hourly windows of ``feed``, which the stream takes one arrival day at a time.

    Each day's messages land in ``{base}/feed`` and the stream then takes up what
    has landed, as a nightly run would.  A later call with the same ``base`` goes
    on after the last landed day.
    """
    landing, out = f"{base}/feed", f"{base}/windows"

    def take_up() -> None:
        start_hourly_revenue_stream(spark, landing, out, f"{base}/checkpoint", available_now=True).awaitTermination()

    day = F.to_date("ArrivedAt")
    days = feed.select(day.alias("day")).distinct()
    if _exists(spark, landing):
        take_up()
        landed = spark.read.parquet(landing).agg(F.max(day)).first()[0]
        days = days.filter(F.col("day") > F.lit(landed))
    for row in days.orderBy("day").collect():
        feed.filter(day == F.lit(row.day)).write.mode("append").parquet(landing)
        take_up()
    return spark.read.schema(HOURLY_SCHEMA).parquet(out)


SALE_KEY = ["CustomerID", "StockCode", "Size"]


def run_sales_totals(spark: SparkSession, source: str, base: str) -> None:
    """Bring the sales totals under ``base`` up to date with every file in ``source``.

    The stream's state holds, for each customer, product and number of units, what
    was sold in each country and whether it was cancelled.  Each run reads new
    files only and writes the totals that changed, as one folder per micro-batch;
    a repeated micro-batch replaces its own folder.
    """
    sale = F.coalesce(F.col("Quantity") >= 0, F.lit(True))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{base}/totals/batch={batch}")

    def totals(messages: DataFrame) -> DataStreamWriter:
        counted = messages.filter(F.col("CustomerID").isNotNull() & (~sale | ~F.col("UnitPrice").eqNullSafe(0)))
        keys = ["CustomerID", "StockCode", F.abs("Quantity").alias("Size"), sale.alias("Sale"), F.when(sale, F.col("Country")).alias("Country")]
        return counted.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("Lines"), F.sum(line_total()).alias("Revenue"), F.max("InvoiceDate").alias("LastSale")
        ).writeStream.outputMode("update").foreachBatch(write)

    run_new_messages(spark, source, f"{base}/totals-feed", f"{base}/totals", totals)


def sales_totals(spark: SparkSession, base: str) -> DataFrame:
    """Lines, revenue and last sale of everything sold and not cancelled, from the totals under ``base``.

    A cancellation takes back all sales of its customer, product and number of
    units, whether they came before or after it.
    """
    key = [*SALE_KEY, "Sale", "Country"]
    written = spark.read.parquet(f"{base}/totals")
    latest = written.groupBy(*key).agg(F.max_by(F.struct("Lines", "Revenue", "LastSale"), "batch").alias("now")).select(*key, "now.*")
    return latest.filter("Sale").join(latest.filter("not Sale").select(*SALE_KEY), SALE_KEY, "left_anti").drop("Sale")
