"""Structured Streaming over the landing folder.

The stream reads landed page files (see ``encore.sources.landing``) in
arrival order; its checkpoint takes the place of the cursor. Each
micro-batch is a batch job run through ``foreachBatch``:

1. flatten the batch's pages and tag each play with the rules it breaks;
2. append rejected plays to the quarantine table, keyed by ``(page_id, item_pos)``;
3. per play key keep the copy of the earliest fetched page and drop keys
   already stored, so overlap between fetches and late plays are handled by
   the key and not by the clock;
4. resolve uncached tracks from the landed lookups and append them, then
   append the facts;
5. optionally republish the stats document.

Every append is keyed against what is already stored and named after its
micro-batch, so a micro-batch that is run again after a failure adds nothing
twice, and a restart from the checkpoint reads only files not yet committed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.operators import charts, contract, loading, pages as page_ops
from encore.plans.load import REJECTED_SCHEMA
from encore.session import bound_listing, shuffle_partitions, use_utc
from encore.sources import fs, landing, sinks
from encore.sources.tables import FACTS, REJECTED, TRACKS, Warehouse, shuffled, stage
from encore.streaming.views import StreamViews, epoch_prefix

# Files older than this, relative to the newest file seen, would otherwise be skipped.
MAX_FILE_AGE = "36500d"


def landed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of ``(page_id, listener_id, fetched_at, body)``."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    bound_listing(spark)
    files = reader.load(f"{folder.rstrip('/')}/{landing.GLOB}")
    return landing.with_file_fields(files)


class IngestBatch:
    """The ``foreachBatch`` function of the ingest stream.

    Every append of micro-batch ``e`` is a run named after the stream and ``e``.
    A retry of the batch (after a crash, Spark replays the same files under the
    same id) reuses whatever that batch already committed instead of computing
    it again, so each batch takes effect exactly once. The stream's own id comes
    from its ``checkpoint``: a new checkpoint is a new stream, whose batches are
    never taken for those of an earlier one.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        documents: DataFrame,
        stats_path: str | None = None,
        as_of=None,
        default_listener_id: int = 0,
        views: StreamViews | None = None,
        checkpoint: str | None = None,
    ):
        self.warehouse = warehouse
        self.documents = documents
        self.stats_path = stats_path
        self.as_of = as_of
        self.default_listener_id = default_listener_id
        self.views = views
        self.checkpoint = checkpoint
        self._stream = None

    def stream(self, spark: SparkSession) -> str:
        """The id that Spark wrote into the checkpoint before the first batch."""
        if self._stream is None:
            text = spark.read.text(f"{self.checkpoint}/metadata").first()[0] if self.checkpoint else '{"id": ""}'
            self._stream = json.loads(text)["id"].replace("-", "")
        return self._stream

    def _once(self, name: str, epoch_id: int, compute, schema) -> DataFrame:
        """This batch's committed run of ``name``, appending ``compute()`` if there is none yet."""
        wh = self.warehouse
        prefix = epoch_prefix(epoch_id, self.stream(wh.spark))
        done = wh.committed_run(name, prefix)
        if done is not None:
            return wh.read_run(done, schema)
        rows = compute()
        if rows.isEmpty():
            return rows
        path = wh.append(name, rows, schema, prefix)
        return wh.read_run(path, schema)

    def __call__(self, pages: DataFrame, epoch_id: int) -> None:
        use_utc(pages.sparkSession)
        staging = self.staging(epoch_id)
        self.take_in(stage(self.tagged_plays(pages), staging), epoch_id)
        fs.remove(pages.sparkSession, staging)

    def staging(self, epoch_id: int) -> str:
        """A new folder for what a micro-batch works out on its way."""
        return f"{self.warehouse.root}/_stream/{epoch_prefix(epoch_id)}{uuid.uuid4().hex}"

    def tagged_plays(self, pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """The pages' plays with the rules they break, and the columns of the pages that ``keep`` names."""
        return contract.with_reasons(page_ops.flatten_plays(pages, self.default_listener_id, with_fetch=True, keep=keep))

    def take_in(self, tagged: DataFrame, epoch_id: int, batch_start: datetime | None = None) -> None:
        """Append what is new in the written ``tagged_plays`` of a micro-batch."""
        spark, wh, staging = self.warehouse.spark, self.warehouse, self.staging(epoch_id)
        batch_cols = [f.name for f in schemas.PLAY_BATCH.fields]

        def quarantine() -> DataFrame:
            known = wh.rejected(REJECTED_SCHEMA).select("page_id", "item_pos")
            rejected = contract.rejected_plays(tagged).select(*batch_cols, "reasons")
            return stage(rejected.join(known, ["page_id", "item_pos"], "left_anti"), f"{staging}/rejected", REJECTED_SCHEMA)

        self._once(REJECTED, epoch_id, quarantine, REJECTED_SCHEMA)

        valid = contract.valid_plays(tagged)

        def facts() -> DataFrame:
            fresh = loading.unstored(loading.earliest_copies(valid), wh.facts(), valid)
            return stage(fresh.select(*loading.FACT_COLUMNS), f"{staging}/facts", schemas.FACTS)

        def tracks() -> DataFrame:
            uncached = loading.uncached_track_ids(valid, shuffled(wh.tracks()))
            resolved = loading.lookup_track_metadata(uncached, self.documents)
            return stage(loading.new_tracks(resolved), f"{staging}/tracks", schemas.TRACKS)

        new_tracks = self._once(TRACKS, epoch_id, tracks, schemas.TRACKS)
        new_facts = self._once(FACTS, epoch_id, facts, schemas.FACTS)
        if self.views is not None:
            self.views.update(epoch_id, new_facts, new_tracks, self.stream(spark), batch_start)
        # A replayed batch may have been stopped after its appends, so what counts is that it has any.
        if self.stats_path and not (new_tracks.isEmpty() and new_facts.isEmpty()):
            document = charts.publish_stats(wh.facts(), wh.tracks(), self.as_of)
            sinks.write_stats_document(document, self.stats_path)
        fs.remove(spark, staging)


def start_ingest(
    spark: SparkSession,
    landing_folder: str,
    warehouse: Warehouse,
    documents: DataFrame,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    stats_path: str | None = None,
    as_of=None,
    available_now: bool = True,
    views: StreamViews | None = None,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once every landed file is in.

    With ``views``, the views are seeded from the stored history (once) and
    then updated by every micro-batch.
    """
    use_utc(spark)
    if views is not None:
        views.seed()
    stream = landed_stream(spark, landing_folder, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(IngestBatch(warehouse, documents, stats_path, as_of, views=views, checkpoint=checkpoint))
        .option("checkpointLocation", checkpoint)
        .queryName(f"ingest_{uuid.uuid4().hex[:8]}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class InFetchOrder:
    """A ``foreachBatch`` function that hands pages on by the stretch of time they were fetched in.

    Spark chooses a micro-batch's files by their modification times, which need
    not follow the fetches. So each micro-batch takes all that has landed, and is
    cut here: ``step`` gets every stretch by itself, in order, under a number of
    its own. A micro-batch that is replayed finds the stretches it finished.

    Its pages are parsed once for all stretches, by all cores; a stretch then
    reads only its own plays. Spark can't skip the files of other stretches in
    a micro-batch itself, which would be read again for each of them.
    """

    def __init__(self, step: IngestBatch):
        self.step = step

    def __call__(self, pages: DataFrame, epoch_id: int) -> None:
        use_utc(pages.sparkSession)
        staging = self.step.staging(epoch_id)
        plays = self.step.tagged_plays(pages, [landing.STRETCH])
        plays.write.partitionBy(landing.STRETCH).parquet(staging)
        for start, own in landing.in_order(pages.sparkSession.read.schema(plays.schema).parquet(staging)):
            self.step.take_in(own, start // 3600 * 1_000_000 + epoch_id, datetime.fromtimestamp(start, timezone.utc))
        fs.remove(pages.sparkSession, staging)


def start_in_fetch_order(
    spark: SparkSession,
    landing_folder: str,
    warehouse: Warehouse,
    documents: DataFrame,
    checkpoint: str,
    views: StreamViews | None = None,
    stats_path: str | None = None,
    as_of=None,
) -> StreamingQuery:
    """Take in pages landed by ``landing.land_by_fetch_time``, one stretch after another; stops once all are in."""
    use_utc(spark)
    if views is not None:
        views.seed()
    stream = spark.readStream.schema(landing.STRETCHES).option("maxFileAge", MAX_FILE_AGE).parquet(landing_folder)
    step = InFetchOrder(IngestBatch(warehouse, documents, stats_path, as_of, views=views, checkpoint=checkpoint))
    return stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_dedup_within_watermark(
    spark: SparkSession,
    folder: str,
    sink: str,
    checkpoint: str,
    delay: str = "1 day",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Valid plays of the pages in a Parquet folder, one per key within an event-time watermark of ``delay``.

    The stream stops once all files are in. Started again, it goes on with those added since.

    The contract is checked first, before the watermark can drop anything.
    Plays arriving later than ``delay`` behind the newest event time are
    discarded by the watermark, so this stream is a fast, bounded-state
    view; the keyed appends of the ingest stream remain the lasting guarantee.
    A play dated after its fetch counts as played then: a device with a fast
    clock doesn't move the watermark past other listeners' plays.

    Every micro-batch reads and writes each partition of the remembered keys,
    however few these are. ``state_partitions`` limits their number, which the
    first start fixes; without it they are the session's shuffle partitions.
    """
    use_utc(spark)
    stream = spark.readStream.schema(schemas.PLAY_PAGES).option("maxFileAge", MAX_FILE_AGE).parquet(folder)
    flat = page_ops.flatten_plays(stream, with_fetch=True, dedupe=False)
    valid = contract.valid_plays(contract.with_reasons(flat)).withColumn("event_ts", F.least("played_ts", "fetched_at"))
    deduped = valid.withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(loading.PLAY_KEY).drop("event_ts", "fetched_at")
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if state_partitions is None:
        return writer.start()
    with shuffle_partitions(spark, state_partitions):
        return writer.start()


__all__ = ["IngestBatch", "landed_stream", "start_dedup_within_watermark", "start_in_fetch_order", "start_ingest"]
