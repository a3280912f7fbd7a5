"""Structured Streaming ingestion of landed feed files into the events table.

The landing folder is a file stream source of text, cut before each feature so
that many tasks share a large response, and parsed with the fixed GeoJSON
schema. Each micro-batch is handed to ``foreachBatch``, which upserts its
keyed features into the versioned events table (``VersionedTable``) and
brings maintained aggregates up to date from the change the batch makes.

Exactly-once effect across failures and restarts: every table version is
tagged with the micro-batch that produced it, told apart from those of other
checkpoints by the query's own id. When Spark replays a micro-batch whose
table write had already committed, the table write is skipped. Aggregates are
tagged with the table version that they describe. One that lags behind by
more than the current batch, for instance after a batch run, is counted anew.
Progress is kept in the query's checkpoint folder.

File names sort in fetch order. The table knows which response each row came from, so a
response that lands late cannot undo a newer row.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from roadpulse.functions.time import utc_date
from roadpulse.operators.feed_audit import feature_quarantine
from roadpulse.operators.merge import latest_per_key
from roadpulse.operators.normalize import canonical_features
from roadpulse.plans.ingest import add_to_quarantine
from roadpulse.schema import (
    DATE,
    EVENT_COLUMNS,
    INGEST_GEOJSON_SCHEMA,
    MUNICIPALITY,
    QUARANTINE_GEOJSON_SCHEMA,
)
from roadpulse.sources.geojson import cut_features, cut_options, cut_text, explode_features
from roadpulse.sources.table_store import Version, VersionedTable

LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class MaintainedCount:
    """A count of events per group kept up to date as upserts change the table.

    ``group`` computes the group value from event columns; rows whose group
    is NULL are not counted. The counts live in their own versioned table
    of (``name``, ``event_count``).
    """

    name: str
    group: Callable[[], Column]
    data_type: object
    path: str

    def schema(self) -> StructType:
        return StructType([StructField(self.name, self.data_type, True), StructField("event_count", LongType(), True)])

    def table(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, self.path, self.schema())

    def counts_of(self, rows: DataFrame, sign: int) -> DataFrame:
        g = self.group()
        return (
            rows.where(g.isNotNull())
            .groupBy(g.alias(self.name))
            .agg((F.count(F.lit(1)) * F.lit(sign)).alias("event_count"))
        )

    def recount(self, spark: SparkSession, events: VersionedTable) -> None:
        """Count the current events, unless the stored counts describe them already."""
        store, described, current = self.table(spark), self.table(spark).latest(), events.latest()
        if described is None or described.tag != current.number:
            store.write(self.counts_of(events.read(current), 1), tag=current.number)

    def apply(self, spark: SparkSession, change: DataFrame, before: Version, after: Version) -> None:
        """Follow the table from one version to the next by its signed changes."""
        store = self.table(spark)
        latest = store.latest()
        if latest is None or latest.tag != before.number:
            return
        delta = self.counts_of(change.where("_sign = 1"), 1).unionByName(self.counts_of(change.where("_sign = -1"), -1))
        current = store.read()
        updated = (
            current.unionByName(delta)
            .groupBy(self.name)
            .agg(F.sum("event_count").alias("event_count"))
            .where(F.col("event_count") != 0)
        )
        store.write(updated, tag=after.number)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table(spark).read()


def daily_counts_maintained(path: str) -> MaintainedCount:
    """Events per UTC occurrence date, following date moves and removals."""
    from pyspark.sql.types import DateType

    return MaintainedCount("event_date", lambda: utc_date(F.col(DATE)), DateType(), path)


def municipality_counts_maintained(path: str) -> MaintainedCount:
    """Events per exact municipality text, following renames and removals."""
    from pyspark.sql.types import StringType

    return MaintainedCount(MUNICIPALITY, lambda: F.col(MUNICIPALITY), StringType(), path)


def landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The text of landed GeoJSON files under ``landing_dir`` as a stream of pieces for ``cut_features``.

    Sets the session to look up the new files in a few tasks for each core; Spark would start one for each file.
    """
    tasks = min(int(spark.conf.get(LOOKUP_TASKS)), 4 * spark.sparkContext.defaultParallelism)
    spark.conf.set(LOOKUP_TASKS, str(tasks))
    reader = spark.readStream.options(**cut_options())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return cut_text(reader.text(landing_dir))


def batch_tag(query_id: str, batch_id: int) -> int:
    """A tag for the versions that a micro-batch writes, different for every checkpoint."""
    return int.from_bytes(hashlib.blake2b(f"{query_id}/{batch_id}".encode(), digest_size=7).digest())


def restart_tag(spark: SparkSession, checkpoint_path: str) -> int | None:
    """The tag of the last micro-batch begun, which a restart may run again; None before the first."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint_path, "offsets")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    begun = [int(name) for name in names if name.isdigit()]
    return batch_tag(checkpoint_id(spark, checkpoint_path), max(begun)) if begun else None


def checkpoint_id(spark: SparkSession, checkpoint_path: str) -> str:
    """The text by which Spark tells a query's checkpoint from all others."""
    return spark.read.text(f"{checkpoint_path.rstrip('/')}/metadata").first()[0]


def upsert_batch(
    spark: SparkSession,
    documents: DataFrame,
    base: str,
    table_path: str,
    tag: int,
    maintained: list[MaintainedCount],
    stream: str | None = None,
) -> None:
    """Apply one micro-batch of landed documents to the table and its aggregates, see ``upsert_features``."""
    upsert_features(spark, lambda: explode_features(documents, base), table_path, tag, maintained, stream)


def upsert_features(
    spark: SparkSession,
    features: Callable[[], DataFrame],
    table_path: str,
    tag: int,
    maintained: list[MaintainedCount],
    stream: str | None = None,
) -> None:
    """Apply the features of one micro-batch to the table and its aggregates.

    A batch whose tag the table has is neither read nor applied again; aggregates that it
    had not reached are counted anew.
    """
    table = VersionedTable(spark, table_path)
    if tag not in [v.tag for v in table.versions()]:
        canonical = canonical_features(features())
        changed = table.upsert(latest_per_key(canonical, with_order=True), tag=tag, stream=stream)
        if changed and maintained:
            replaced = changed.rows.where("old IS NOT NULL").select("old.*")
            signed = [rows.select(*EVENT_COLUMNS, F.lit(sign).alias("_sign")) for rows, sign in ((changed.rows, 1), (replaced, -1))]
            for count in maintained:
                count.apply(spark, signed[0].unionByName(signed[1]), changed.before, changed.after)
    for count in maintained:
        count.recount(spark, table)


def start_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    base: str,
    table_path: str,
    checkpoint_path: str,
    initial: DataFrame | None = None,
    maintained: list[MaintainedCount] | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start applying newly landed files to the events table at ``table_path``.

    ``initial`` seeds an absent table (version 0); maintained aggregates are
    counted from the current table when absent or out of date. With ``available_now``
    the query processes the files present and stops; a restart resumes from
    ``checkpoint_path`` and sees only files not yet processed. Otherwise a
    micro-batch starts every ``interval``; each rewrites the months that it changes.
    """
    maintained = maintained or []
    table = VersionedTable(spark, table_path)
    if not table.exists():
        if initial is not None:
            table.write(initial.select(*EVENT_COLUMNS))
        else:
            table.create()
    for count in maintained:
        count.recount(spark, table)

    def each_batch(text: DataFrame, batch_id: int) -> None:
        session = text.sparkSession
        stream = checkpoint_id(session, checkpoint_path)
        tag = batch_tag(stream, batch_id)
        upsert_features(session, lambda: cut_features(text, base, INGEST_GEOJSON_SCHEMA), table_path, tag, maintained, stream)

    writer = (
        landed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_quarantine_stream(
    spark: SparkSession,
    landing_dir: str,
    base: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Add the quarantine rows of newly landed features to a Parquet table.

    A micro-batch that runs again after a failure adds only the rows that the table
    does not have, so a restart neither loses nor repeats rows. A table that Spark's file
    sink wrote can't be continued, since readers see only the files in that sink's log.
    """
    log = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(output_path, "_spark_metadata")
    if log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(log):
        raise ValueError(f"{output_path} was written by a file sink; name a new folder")

    def each_batch(text: DataFrame, batch_id: int) -> None:
        add_to_quarantine(feature_quarantine(cut_features(text, base, QUARANTINE_GEOJSON_SCHEMA)), output_path)

    writer = landed_stream(spark, landing_dir).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


__all__ = [
    "MaintainedCount",
    "daily_counts_maintained",
    "landed_stream",
    "municipality_counts_maintained",
    "restart_tag",
    "start_feed_stream",
    "start_quarantine_stream",
    "upsert_batch",
    "upsert_features",
]
