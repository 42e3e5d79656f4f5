"""Streaming preparation, daily totals, feed ingestion and service monitoring."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cobuy.functions.dayparts import daypart_five
from cobuy.operators import prepare as prep
from cobuy.operators.joins import maybe_broadcast
from cobuy.sources.delimited import ingest_interaction_lines
from cobuy.sources.workspace import path_exists
from cobuy.streaming.batches import BatchStore
from cobuy.streaming.source import file_stream, start


def _write_batch(df: DataFrame, path: str) -> None:
    """Replace one batch's output folder (idempotent when a batch is replayed)."""
    df.hint("rebalance").write.mode("overwrite").parquet(path)


def _deadline(day_col: str, lateness_days: int):
    """End of the business day (UTC) plus the allowed lateness, as a timestamp."""
    return F.timestamp_seconds((F.unix_date(F.col(day_col)) + F.lit(lateness_days + 1)) * F.lit(86400))


# Preparation and daily totals -----------------------------------------------
#
# mark(n) is the largest load time seen up to batch n. A day is finished once
# its cut-off (end of day plus the lateness) is below that mark: with files in
# load order, any later line of it would be late. Batch n emits the days whose
# cut-off lies in [mark(n-1), mark(n)), and again those finished earlier for
# which it brought on-time lines, from a file that came out of order. Closing
# a bounded replay emits the days from the last mark on. An emission holds
# whole days; the last one that has a day counts.

class _DailySums:
    """Sums per key that a stream adds up batch by batch and emits day by day."""

    def __init__(self, spark: SparkSession, root: str, day: str, keys: str, sums: str, emitted: str, lateness_days: int = 7):
        self.spark, self.root, self.day, self.lateness_days = spark, root, day, lateness_days
        names = lambda fields: [f.split()[0] for f in fields.split(", ")]
        self.keys, self.emitted_columns = names(keys), names(emitted)
        self.emit_schema = f"{emitted}, emit long"
        add_up = lambda rows: rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in names(sums)])
        self.partials = BatchStore(spark, f"{root}/partials", f"{keys}, {sums}", add_up, order_by=day)
        self.marks = BatchStore(spark, f"{root}/progress", "loaded_max timestamp")
        self.emissions = BatchStore(spark, f"{root}/emitted", self.emit_schema, self.last_emitted, order_by=day)

    def last_emitted(self, rows: DataFrame) -> DataFrame:
        """The rows of each day's last emission."""
        last = rows.groupBy(F.col(self.day).alias("last_day")).agg(F.max("emit").alias("last"))
        return rows.join(last, (F.col(self.day) == F.col("last_day")) & (F.col("emit") == F.col("last")), "left_semi")

    def _finishing(self, rows: DataFrame, lo, hi) -> DataFrame:
        """Rows of days whose cut-off lies in [lo, hi); None bounds are open."""
        deadline = _deadline(self.day, self.lateness_days)
        if lo is not None:
            # The plain comparison lets the reader skip files of earlier days.
            first_day = F.date_sub(F.to_date(F.lit(lo)), self.lateness_days + 2)
            rows = rows.where((deadline >= F.lit(lo)) & (F.col(self.day) >= first_day))
        return rows if hi is None else rows.where(deadline < F.lit(hi))

    def add(self, partial: DataFrame, batch: int, batch_max, summarize) -> None:
        """Store a batch's sums and emit the days that it finishes or adds to."""
        self.partials.add(partial, batch)
        before = self.marks.only(batch - 1).first()[0] if batch else None
        mark = before if batch_max is None or (before is not None and before > batch_max) else batch_max
        self.marks.add(self.spark.createDataFrame([(mark,)], "loaded_max timestamp"), batch)
        rows = self.partials.before(batch + 1)
        ready = self._finishing(rows, before, mark) if mark is not None else rows.limit(0)
        if before is not None:
            reopened = self.partials.only(batch).where(_deadline(self.day, self.lateness_days) < F.lit(before))
            ready = ready.unionByName(rows.join(reopened.select(self.day).distinct(), self.day, "left_semi").select(rows.columns))
        self.emissions.add(summarize(ready).withColumn("emit", F.lit(2 * batch).cast("long")), batch)

    def _closing(self) -> str:
        return f"{self.root}/closed/{self.partials.batches()}"

    def close(self, summarize) -> None:
        """Emit the days still open after the last batch."""
        batches = self.partials.batches()
        mark = self.marks.only(batches - 1).first()[0] if batches else None
        left = summarize(self._finishing(self.partials.before(batches), mark, None))
        _write_batch(left.withColumn("emit", F.lit(2 * batches - 1).cast("long")), self._closing())

    def result(self) -> DataFrame:
        rows = self.emissions.all()
        if path_exists(self.spark, self._closing()):
            rows = rows.unionByName(self.spark.read.schema(self.emit_schema).parquet(self._closing()))
        return self.last_emitted(rows).select(*self.emitted_columns)


def _prepared(spark: SparkSession, root: str, lateness_days: int = 7) -> _DailySums:
    key = "country string, region string, actor string, stamp string, item int"
    return _DailySums(spark, root, "day", f"{key}, day date, hhmmss int", "qty long",
                      f"{key}, qty long, day date, hhmmss int, daypart string", lateness_days)


def _sum_groups(rows: DataFrame) -> DataFrame:
    groups = rows.groupBy("country", "region", "actor", "stamp", "item", "day", "hhmmss").agg(F.sum("qty").alias("qty"))
    return groups.withColumn("daypart", daypart_five("hhmmss"))


def start_prepare(
    spark: SparkSession,
    source: str,
    schema: StructType,
    products: DataFrame,
    root: str,
    lateness_days: int = 7,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Prepare sales lines continuously as files land in ``source``.

    Lines loaded after the end of their business day (UTC) plus
    ``lateness_days`` are late: they are written unchanged to ``<root>/late``
    and never reach the result. On-time lines are matched to the cleaned
    catalogue and summed per group within the batch. Once the load clock
    passes a day's cut-off, that day's groups are emitted; on-time lines that
    come after that replace the day.
    """
    catalog = prep.clean_catalog(products)

    def handle(batch: DataFrame, batch_id: int) -> None:
        late = _deadline("trans_date", lateness_days) < F.col("loaded_at")
        batch = batch.withColumn("_late", late).persist()
        _write_batch(batch.where("_late").drop("_late"), f"{root}/late/batch_id={batch_id}")
        on_time = batch.where(~F.col("_late")).drop("_late")
        partial = prep.sum_quantities(prep.attach_products(on_time, catalog))
        newest = batch.agg(F.max("loaded_at")).first()[0]
        _prepared(batch.sparkSession, root, lateness_days).add(partial, batch_id, newest, _sum_groups)
        batch.unpersist()

    return start(file_stream(spark, source, schema, max_files_per_trigger), handle, f"{root}/_checkpoint", available_now)


def close_prepare(spark: SparkSession, root: str, lateness_days: int = 7) -> None:
    """After a bounded replay has ended, emit the days still open."""
    _prepared(spark, root, lateness_days).close(_sum_groups)


def prepare_result(spark: SparkSession, root: str) -> DataFrame:
    """The prepared table written by the stream."""
    return _prepared(spark, root).result()


def _totals(spark: SparkSession, root: str, lateness_days: int = 7) -> _DailySums:
    key = "store_country string, store_region string, trans_date date, daypart string"
    return _DailySums(spark, root, "trans_date", f"{key}, tx_stamp string", "lines long, units long",
                      f"{key}, lines long, units long, transactions long", lateness_days)


def _total_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("store_country", "store_region", "trans_date", "daypart").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.count_distinct("tx_stamp").alias("transactions"))


def start_daily_totals(
    spark: SparkSession,
    source: str,
    schema: StructType,
    root: str,
    lateness_days: int = 7,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Running lines, units and transactions per store region, day and daypart.

    Late lines are counted per business day in ``<root>/late_counts`` and left
    out. A day's totals are emitted once its cut-off has passed on the load
    clock, and anew when on-time lines come after that.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        late = _deadline("trans_date", lateness_days) < F.col("loaded_at")
        batch = batch.withColumn("_late", late).persist()
        late_counts = batch.where("_late").groupBy("trans_date").agg(F.count(F.lit(1)).alias("late_lines"))
        _write_batch(late_counts, f"{root}/late_counts/batch_id={batch_id}")
        on_time = batch.where(~F.col("_late")).withColumn("daypart", daypart_five("hhmmss"))
        partial = on_time.groupBy("store_country", "store_region", "trans_date", "daypart", "tx_stamp").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("line_qty").alias("units"))
        newest = batch.agg(F.max("loaded_at")).first()[0]
        _totals(batch.sparkSession, root, lateness_days).add(partial, batch_id, newest, _total_up)
        batch.unpersist()

    return start(file_stream(spark, source, schema, max_files_per_trigger), handle, f"{root}/_checkpoint", available_now)


def close_daily_totals(spark: SparkSession, root: str, lateness_days: int = 7) -> None:
    """After a bounded replay has ended, emit the days still open."""
    _totals(spark, root, lateness_days).close(_total_up)


def daily_totals_result(spark: SparkSession, root: str) -> DataFrame:
    return _totals(spark, root).result()


# Feed ingestion --------------------------------------------------------------

FEED_ROWS = ("path string, line_no long, country string, region string, actor string, item string, purchases int, "
             "daypart string")
FEED_REJECTS = "path string, line_no long, line string, reason string"


def numbered_lines(lines: DataFrame) -> DataFrame:
    """(path, line_no, line) of text lines that Spark read in splits.

    ``lines`` has (path, line, file, block), the last two telling the split. A
    line's number is its place in the split plus the lines of the file's
    earlier splits, so a file may be read by many tasks.
    """
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    splits = placed.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(maybe_broadcast(splits), ["file", "block"]).select("path", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def start_feed_ingest(
    spark: SparkSession,
    source: str,
    root: str,
    sep: str = ",",
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest comma-separated interaction files as they land.

    Lines are numbered within their file and parsed by field position;
    malformed lines go to quarantine. The file source's checkpoint records
    processed files, so a restart skips them.
    """
    stream = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).option("lineSep", "\n").text(source)
    path = F.col("path") if "path" in stream.columns else F.col("_metadata.file_path")
    lines = stream.select(path.alias("path"), F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.file_block_start").alias("block"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = ingest_interaction_lines(numbered_lines(batch), sep)
        BatchStore(batch.sparkSession, f"{root}/quarantine", FEED_REJECTS).add(bad, batch_id)
        BatchStore(batch.sparkSession, f"{root}/rows", FEED_ROWS).add(good, batch_id)

    return start(lines, handle, f"{root}/_checkpoint", available_now)


def feed_ingest_result(spark: SparkSession, root: str) -> DataFrame:
    return BatchStore(spark, f"{root}/rows", FEED_ROWS).all()


def feed_ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The malformed lines, each with its file, number and text."""
    return BatchStore(spark, f"{root}/quarantine", FEED_REJECTS).all()


# Service monitor -------------------------------------------------------------

CALL_COUNTS = ("calls", "failures", "empty_replies", "null_replies")


def _calls(spark: SparkSession, root: str) -> BatchStore:
    return BatchStore(spark, f"{root}/parts", "hour timestamp, tx_id string, " + ", ".join(f"{c} long" for c in CALL_COUNTS),
                      lambda rows: rows.groupBy("hour", "tx_id").agg(*[F.sum(c).alias(c) for c in CALL_COUNTS]))


def start_service_monitor(
    spark: SparkSession,
    source: str,
    schema: StructType,
    root: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Calls, failures, empty and null replies per hour of the service's replies.

    Each batch stores its counts per (hour, transaction) under
    ``<root>/parts``, which also tells how often a transaction was called.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Whole UTC hours, whatever the session time zone.
        hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("served_at")) / 3600) * 3600)
        part = batch.groupBy(hour.alias("hour"), "tx_id").agg(
            F.count(F.lit(1)).alias("calls"),
            F.count(F.when(F.col("status") != 200, 1)).alias("failures"),
            F.count(F.when((F.col("status") == 200) & (F.col("reply") == ""), 1)).alias("empty_replies"),
            F.count(F.when(F.col("reply").isNull(), 1)).alias("null_replies"),
        )
        _calls(batch.sparkSession, root).add(part, batch_id)

    return start(file_stream(spark, source, schema, max_files_per_trigger), handle, f"{root}/_checkpoint", available_now)


def service_monitor_result(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: calls, failures, empty replies, null replies and retried transactions."""
    calls = _calls(spark, root)
    per_tx_hour = calls.merge(calls.all())
    retried_tx = per_tx_hour.groupBy("tx_id").agg(F.sum("calls").alias("_all")).where(F.col("_all") > 1)
    flagged = per_tx_hour.join(retried_tx.select("tx_id", F.lit(True).alias("_r")), "tx_id", "left")
    return flagged.groupBy("hour").agg(
        F.sum("calls").cast("bigint").alias("calls"),
        F.sum("failures").cast("bigint").alias("failures"),
        F.sum("empty_replies").cast("bigint").alias("empty_replies"),
        F.sum("null_replies").cast("bigint").alias("null_replies"),
        F.count(F.when(F.col("_r"), 1)).alias("retried"),
    )
