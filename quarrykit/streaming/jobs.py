"""Structured Streaming jobs over landing folders that keep receiving files.

Each job reads a landing folder of parquet files (one or more per delivery,
arriving in landing order) with the fixed landing schema, and processes every
micro-batch with ``foreachBatch`` into a ``BatchStore``:

1. keep one copy per landed line within the batch (earliest landing, then
   smallest line_id) and drop lines an earlier batch already consumed, using a
   ledger of consumed lines partitioned by export date so that the history
   lookup reads only the dates present in the batch;
2. judge the new lines exactly as the batch ingest does;
3. append outputs and the ledger rows, then commit the batch.

The final tables therefore equal the batch jobs over the whole log, whatever
the batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarrykit.operators import accounts as acc
from quarrykit.operators import text
from quarrykit.sources.accounts import account_quarantine, account_rows, judge_account_lines
from quarrykit.sources.catalog import catalog_quarantine, catalog_records, judge_catalog_lines
from quarrykit.sources.landing import (CATALOG_LINE_SCHEMA, LINE_KEY, LINE_SCHEMA, export_day,
                                       first_copies, same_days)
from quarrykit.sources.tracks import judge_track_lines, track_points, track_quarantine
from quarrykit.streaming.batches import BatchStore

LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                              T.StructField("line_no", T.IntegerType()),
                              T.StructField("export_day", T.StringType())])
POINT_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("label", T.DoubleType()),
    T.StructField("features", T.ArrayType(T.DoubleType()))])
RECORD_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("doc_id", T.StringType()), T.StructField("text", T.StringType())])
ACCOUNT_TABLE_SCHEMA = T.StructType(
    [T.StructField("account_id", T.LongType()), T.StructField("export_date", T.DateType()),
     T.StructField("line_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in acc.FEATURE_COLUMNS + ["label"]])
YEAR_COUNT_SCHEMA = T.StructType([T.StructField("year", T.DoubleType()),
                                  T.StructField("n_points", T.LongType())])
PAIR_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType()),
                            T.StructField("token", T.StringType()),
                            T.StructField("tf", T.LongType())])
DOC_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType())])
DF_SCHEMA = T.StructType([T.StructField("token", T.StringType()),
                          T.StructField("df", T.LongType())])
FILE_COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("n_lines", T.LongType()), T.StructField("n_accepted", T.LongType()),
    T.StructField("n_rejected", T.LongType()), T.StructField("deliveries", T.LongType()),
    T.StructField("first_landed_at", T.TimestampType())])
DELIVERY_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                                T.StructField("file_name", T.StringType()),
                                T.StructField("landed_at", T.TimestampType()),
                                T.StructField("export_day", T.StringType())])


def landing_stream(spark: SparkSession, landing_dir: str, catalog: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of a landing folder in arrival order.

    Files count however old they are: a late delivery may keep its original time.
    """
    reader = (spark.readStream.schema(CATALOG_LINE_SCHEMA if catalog else LINE_SCHEMA)
              .option("recursiveFileLookup", "true").option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def new_lines(store: BatchStore, batch: DataFrame, batch_id: int, ledger: str = "ledger"
              ) -> DataFrame:
    """Lines first seen in this batch: one copy each, none consumed before.

    Copies of a line share its file name and so its export day; the ledger is
    partitioned by that day, and only the days present in the batch are read.
    The days are those of all lines, so that copies need not be found just to list them.
    """
    day = export_day(F.col("file_name")).alias("export_day")
    seen = same_days(store.read(ledger, LEDGER_SCHEMA, before=batch_id), batch.select(day))
    kept = first_copies(batch).withColumn("export_day", day)
    return kept.join(seen, LINE_KEY + ["export_day"], "left_anti")


def _ledger_rows(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_KEY, "export_day")


def run(batch_fn, stream: DataFrame, checkpoint: str, available_now: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


class _Job:
    """Shared frame of a streaming job: skip committed batches, then commit."""

    catalog = False

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = BatchStore(spark, root)
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        attempt = self.store.begin()
        self.process(batch, batch_id, attempt)
        self.store.commit(batch_id, attempt)

    def process(self, batch: DataFrame, batch_id: int, attempt: str) -> None:
        raise NotImplementedError

    def start(self, landing_dir: str, max_files_per_trigger: int | None = None,
              available_now: bool = True, processing_time: str | None = None
              ) -> StreamingQuery:
        """Start the stream; by default it processes what has landed and stops.

        ``available_now=False`` with ``processing_time`` (e.g. "1 minute")
        keeps it running, picking up new files at that interval.
        """
        stream = landing_stream(self.spark, landing_dir, self.catalog, max_files_per_trigger)
        return run(self, stream, f"{self.root}/_checkpoint", available_now, processing_time)


class TrackIngest(_Job):
    """Append valid track points and quarantined lines as track files land."""

    def process(self, batch, batch_id, attempt):
        fresh = new_lines(self.store, batch, batch_id).persist()
        judged = judge_track_lines(fresh.drop("export_day"))
        self.store.append("points", track_points(judged), batch_id, attempt)
        self.store.append("quarantine", track_quarantine(judged), batch_id, attempt)
        self.store.append("ledger", _ledger_rows(fresh), batch_id, attempt, ("export_day",))
        fresh.unpersist()

    def points(self) -> DataFrame:
        return self.store.read("points", POINT_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self.store.read("quarantine", T.StructType([
            T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType()),
            T.StructField("reason", T.StringType())]))


class CatalogIngest(_Job):
    """Append product records and quarantined lines as catalog files land."""

    catalog = True

    def process(self, batch, batch_id, attempt):
        fresh = new_lines(self.store, batch, batch_id).persist()
        judged = judge_catalog_lines(fresh.drop("export_day"))
        self.store.append("records", catalog_records(judged), batch_id, attempt)
        self.store.append("quarantine", catalog_quarantine(judged), batch_id, attempt)
        self.store.append("ledger", _ledger_rows(fresh), batch_id, attempt, ("export_day",))
        fresh.unpersist()

    def records(self) -> DataFrame:
        return self.store.read("records", RECORD_SCHEMA)


class AccountUpsert(_Job):
    """Keep the per-account feature table current as account exports land.

    Each batch writes a full snapshot: the previous snapshot upserted with the
    batch's accounts (later export date, or same date and larger line_id, wins).
    """

    def process(self, batch, batch_id, attempt):
        fresh = new_lines(self.store, batch, batch_id).persist()
        judged = judge_account_lines(fresh.drop("export_day"))
        incoming = acc.payment_features(account_rows(judged))
        current = self.store.latest("features", ACCOUNT_TABLE_SCHEMA, before=batch_id)
        merged = acc.upsert_latest(current, incoming).select(*acc.TABLE_COLUMNS)
        self.store.append("features", merged, batch_id, attempt)
        self.store.append("quarantine", account_quarantine(judged), batch_id, attempt)
        self.store.append("ledger", _ledger_rows(fresh), batch_id, attempt, ("export_day",))
        fresh.unpersist()

    def table(self) -> DataFrame:
        return self.store.latest("features", ACCOUNT_TABLE_SCHEMA)


class YearCounts(_Job):
    """Running count of valid track points per year (a snapshot per batch)."""

    def process(self, batch, batch_id, attempt):
        fresh = new_lines(self.store, batch, batch_id).persist()
        points = track_points(judge_track_lines(fresh.drop("export_day")))
        delta = points.groupBy(F.col("label").alias("year")).agg(
            F.count(F.lit(1)).alias("n_points"))
        current = self.store.latest("counts", YEAR_COUNT_SCHEMA, before=batch_id)
        merged = current.unionByName(delta).groupBy("year").agg(
            F.sum("n_points").cast("bigint").alias("n_points"))
        self.store.append("counts", merged, batch_id, attempt)
        self.store.append("ledger", _ledger_rows(fresh), batch_id, attempt, ("export_day",))
        fresh.unpersist()

    def counts(self) -> DataFrame:
        return self.store.latest("counts", YEAR_COUNT_SCHEMA)


class CatalogWeights(_Job):
    """Document frequencies and TF-IDF kept current as catalog files land.

    Per batch the new records' (document, token) counts are appended to a
    term-count log, new documents to a document log, and a snapshot of the
    document frequency of every token is rewritten from the previous one plus
    the pairs that are new in this batch.  TF-IDF is then derived from the
    current counts, since N (and so every idf) moves with each batch.
    """

    catalog = True

    def __init__(self, spark, root, stop_words: DataFrame):
        super().__init__(spark, root)
        self.stop_words = stop_words

    def process(self, batch, batch_id, attempt):
        fresh = new_lines(self.store, batch, batch_id).persist()
        records = catalog_records(judge_catalog_lines(fresh.drop("export_day")))
        self.store.append("terms", text.term_frequency(text.with_tokens(records), self.stop_words), batch_id, attempt)
        # Read back, so that the batch is cut into tokens and counted only once.
        delta = self.store.written("terms", PAIR_SCHEMA, batch_id, attempt)
        # Only documents of this batch can have pairs to compare, which leaves little to shuffle.
        old_pairs = self.store.read("terms", PAIR_SCHEMA, before=batch_id).join(
            records.select("doc_id").distinct(), "doc_id", "left_semi")
        new_pairs = delta.select("doc_id", "token").join(old_pairs, ["doc_id", "token"],
                                                         "left_anti")
        old_docs = self.store.read("documents", DOC_SCHEMA, before=batch_id)
        new_docs = records.select("doc_id").distinct().join(old_docs, "doc_id", "left_anti")
        df_now = (self.store.latest("df", DF_SCHEMA, before=batch_id)
                  .unionByName(new_pairs.groupBy("token").agg(F.count(F.lit(1)).alias("df")))
                  .groupBy("token").agg(F.sum("df").cast("bigint").alias("df")))
        self.store.append("documents", new_docs, batch_id, attempt)
        self.store.append("df", df_now, batch_id, attempt)
        self.store.append("ledger", _ledger_rows(fresh), batch_id, attempt, ("export_day",))
        fresh.unpersist()

    def n_docs(self):
        return self.store.read("documents", DOC_SCHEMA).select(F.count(F.lit(1))).scalar()

    def document_frequency(self) -> DataFrame:
        n = self.n_docs()
        return self.store.latest("df", DF_SCHEMA).select(
            "token", "df", n.alias("n_docs"), (n.cast("double") / F.col("df")).alias("idf"))

    def tfidf(self) -> DataFrame:
        tf = self.store.read("terms", PAIR_SCHEMA).groupBy("doc_id", "token").agg(
            F.sum("tf").cast("bigint").alias("tf"))
        weights = self.document_frequency().select("token", "df", "idf")
        return text.tfidf(tf, weights)


class LineCounts(_Job):
    """Per landed file: lines, accepted, rejected, deliveries, first landing.

    Reads the three landing logs as one stream (a union with a table name).
    """

    TABLES = ["track_lines", "catalog_lines", "account_lines"]

    def start_all(self, landing_dirs: dict[str, str], max_files_per_trigger: int | None = None
                  ) -> StreamingQuery:
        parts = []
        for table in self.TABLES:
            s = landing_stream(self.spark, landing_dirs[table], table == "catalog_lines",
                               max_files_per_trigger)
            parts.append(s.select(F.lit(table).alias("table_name"), "line_id", "file_name",
                                  "line_no", "line", "landed_at"))
        union = parts[0].unionByName(parts[1]).unionByName(parts[2])
        return run(self, union, f"{self.root}/_checkpoint")

    def process(self, batch, batch_id, attempt):
        batch = batch.persist()
        deltas = []
        ledgers = []
        for table, judge in [("track_lines", judge_track_lines),
                             ("catalog_lines", judge_catalog_lines),
                             ("account_lines", judge_account_lines)]:
            rows = batch.where(F.col("table_name") == table).drop("table_name")
            if table == "catalog_lines":
                rows = rows.withColumn("source", F.lit(None).cast("string"))
            fresh = new_lines(self.store, rows, batch_id, ledger=f"ledger_{table}")
            judged = judge(fresh.drop("export_day"))
            outcome = F.col("outcome")
            deltas.append(judged.groupBy("file_name").agg(
                F.count(F.lit(1)).alias("n_lines"),
                F.count_if(outcome == "accepted").alias("n_accepted"),
                F.count_if(~outcome.isin("accepted", "skipped")).alias("n_rejected"))
                .withColumn("table_name", F.lit(table)))
            ledgers.append((table, _ledger_rows(fresh)))
        arrivals = (batch.select("table_name", "file_name", "landed_at").distinct()
                    .withColumn("export_day", export_day(F.col("file_name"))))
        seen = same_days(self.store.read("deliveries", DELIVERY_SCHEMA, before=batch_id), arrivals)
        new_deliveries = arrivals.join(seen, ["table_name", "file_name", "landed_at",
                                              "export_day"], "left_anti")
        per_file = new_deliveries.groupBy("table_name", "file_name").agg(
            F.count(F.lit(1)).alias("deliveries"), F.min("landed_at").alias("first_landed_at"))
        lines = deltas[0].unionByName(deltas[1]).unionByName(deltas[2])
        zero = F.lit(0).cast("bigint")
        delta = (lines.join(per_file, ["table_name", "file_name"], "full")
                 .select("table_name", "file_name",
                         F.coalesce("n_lines", zero).alias("n_lines"),
                         F.coalesce("n_accepted", zero).alias("n_accepted"),
                         F.coalesce("n_rejected", zero).alias("n_rejected"),
                         F.coalesce("deliveries", zero).alias("deliveries"),
                         "first_landed_at"))
        current = self.store.latest("counts", FILE_COUNT_SCHEMA, before=batch_id)
        merged = current.unionByName(delta).groupBy("table_name", "file_name").agg(
            *[F.sum(c).cast("bigint").alias(c)
              for c in ["n_lines", "n_accepted", "n_rejected", "deliveries"]],
            F.min("first_landed_at").alias("first_landed_at"))
        self.store.append("counts", merged, batch_id, attempt)
        self.store.append("deliveries", new_deliveries, batch_id, attempt, ("export_day",))
        for table, rows in ledgers:
            self.store.append(f"ledger_{table}", rows, batch_id, attempt, ("export_day",))
        batch.unpersist()

    def counts(self) -> DataFrame:
        return self.store.latest("counts", FILE_COUNT_SCHEMA)
