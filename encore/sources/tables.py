"""Reading landed tables and the warehouse.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
the landed ``play_pages`` and ``track_documents`` and the warehouse's
``fact_listening_history`` and ``dim_tracks`` as earlier runs left them.

``Warehouse`` layers new loads over such a folder without rewriting it. Each
load appends one run folder per table. A run counts only after Spark's job
commit wrote its ``_SUCCESS`` marker, and the runs of a load only once a claim
(``encore.sources.claims``) lists them all, so a load that dies half way leaves
nothing visible and can simply be run again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.session import bound_listing
from encore.sources import claims, fs

PLAY_PAGES = "play_pages"
TRACK_DOCUMENTS = "track_documents"
FACTS = "fact_listening_history"
TRACKS = "dim_tracks"
REJECTED = "rejected_plays"
CURSORS = "listener_cursors"
COUNTS = "daily_track_counts"

# Latest stored play per listener, and stored plays per day and track.
CURSOR_SCHEMA = T.StructType(
    [T.StructField("listener_id", T.LongType()), T.StructField("latest_ts", T.TimestampType())]
)
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("play_date", T.DateType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("plays", T.LongType()),
        T.StructField("total_ms", T.LongType()),
    ]
)


def latest_plays(facts: DataFrame) -> DataFrame:
    return facts.groupBy("listener_id").agg(F.max("played_ts").alias("latest_ts"))


def count_plays(facts: DataFrame) -> DataFrame:
    return facts.groupBy("play_date", "track_id").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("duration_ms").cast("long").alias("total_ms")
    )


# What is kept beside the plays so that no load or chart reads them all: a seed from the snapshot, a delta per fact run.
SUMMARIES = {CURSORS: (CURSOR_SCHEMA, latest_plays), COUNTS: (COUNTS_SCHEMA, count_plays)}

SCHEMAS = {
    PLAY_PAGES: schemas.PLAY_PAGES,
    TRACK_DOCUMENTS: schemas.TRACK_DOCUMENTS,
    FACTS: schemas.FACTS,
    TRACKS: schemas.TRACKS,
}


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One table of a data folder with its declared schema; an empty typed frame if absent."""
    schema = schema or SCHEMAS[name]
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if not fs.exists(spark, path):
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(path)


def stage(rows: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write ``rows`` to ``path`` and read them back: a cut in lineage that survives lost executors."""
    rows.write.mode("overwrite").parquet(path)
    reader = rows.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def shuffled(rows: DataFrame) -> DataFrame:
    """``rows`` to be joined by a shuffle, for a growing table that one batch after another is joined to.

    Otherwise each of these joins may bring the table to the driver to broadcast it.
    """
    return rows.hint("merge")


LOAD = "run=load-"  # runs that a claim must list


def _run_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def read_pages(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """The landed pages; ``partitions`` deals them out anew, for a table whose few files would leave cores idle."""
    pages = read_table(spark, folder, PLAY_PAGES)
    return pages.repartition(partitions) if partitions else pages


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRACK_DOCUMENTS)


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FACTS)


def read_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRACKS)


class Warehouse:
    """Fact, dimension and quarantine tables under ``root``, over an optional read-only snapshot.

    Facts are partitioned by ``play_date`` inside each run folder, so filters
    on the date prune files.

    The warehouse also keeps every listener's cursor and the plays per day and
    track, so neither a load nor a chart scans the whole history for them: a
    seed computed once from the snapshot, and a delta per fact run, written
    before that run and under the same run id. A delta counts only when its
    fact run does, so no summary ever holds plays whose append was lost.
    """

    PARTITIONS = {FACTS: ["play_date"]}

    def __init__(self, spark: SparkSession, root: str, snapshot: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot = snapshot
        self.written: set[str] = set()  # runs appended through this object

    def claim(self) -> claims.Claim:
        """The runs of finished loads, as a load must see them before it reads any table."""
        return claims.latest(self.spark, self.root)

    def runs(self, name: str) -> list[str]:
        """Folders of the runs that make up a table."""
        of_loads = set(self.claim().runs.get(name, ()))
        found = fs.committed_dirs(self.spark, f"{self.root}/{name}", "run=")
        return [p for p in found if not _run_name(p).startswith(LOAD) or _run_name(p) in of_loads]

    def read_runs(self, name: str, schema: T.StructType, runs: list[str]) -> DataFrame:
        bound_listing(self.spark)
        with_run = T.StructType(schema.fields + [T.StructField("run", T.StringType())])
        return (
            self.spark.read.schema(with_run)
            .option("basePath", f"{self.root}/{name}")
            .parquet(*runs)
            .drop("run")
        )

    def table(self, name: str, schema: T.StructType) -> DataFrame:
        parts = []
        if self.snapshot is not None:
            parts.append(read_table(self.spark, self.snapshot, name, schema))
        runs = self.runs(name)
        if runs:
            parts.append(self.read_runs(name, schema, runs))
        if not parts:
            return empty(self.spark, schema)
        return reduce(lambda a, b: a.unionByName(b), parts)

    def facts(self) -> DataFrame:
        return self.table(FACTS, schemas.FACTS)

    def tracks(self) -> DataFrame:
        return self.table(TRACKS, schemas.TRACKS)

    def rejected(self, schema: T.StructType) -> DataFrame:
        return self.table(REJECTED, schema)

    def init(self) -> None:
        """Create the fact and dimension tables if absent: an empty committed run with each schema."""
        for name, schema in ((FACTS, schemas.FACTS), (TRACKS, schemas.TRACKS)):
            if not self.runs(name):
                self.append(name, empty(self.spark, schema), schema, "init-")

    def cursors(self) -> DataFrame:
        """Per listener the latest stored play as epoch milliseconds (``cursor_ms``)."""
        latest = self._summary(CURSORS).groupBy("listener_id").agg(F.max("latest_ts").alias("latest_ts"))
        return latest.select("listener_id", F.unix_millis("latest_ts").alias("cursor_ms"))

    def daily_track_counts(self) -> DataFrame:
        """Stored plays and their milliseconds per ``play_date`` and ``track_id``."""
        return self._summary(COUNTS).groupBy("play_date", "track_id").agg(
            F.sum("plays").cast("long").alias("plays"), F.sum("total_ms").cast("long").alias("total_ms")
        )

    def track_counts(self) -> DataFrame:
        """The rows that ``daily_track_counts`` merges, for sums over them: a day and track may have several."""
        return self._summary(COUNTS)

    def _summary(self, name: str) -> DataFrame:
        """The seed and the deltas of the fact table's runs, to be merged by the caller."""
        schema, summarise = SUMMARIES[name]
        paths = []
        if self.snapshot is not None:
            seed = self.committed_run(name, "seed-")
            paths.append(seed or self.append(name, summarise(read_table(self.spark, self.snapshot, FACTS)), schema, "seed-"))
        fact_runs = {_run_name(p) for p in self.runs(FACTS)}
        paths += [p for p in fs.committed_dirs(self.spark, f"{self.root}/{name}", "run=") if _run_name(p) in fact_runs]
        if not paths:
            return empty(self.spark, schema)
        bound_listing(self.spark)
        return self.spark.read.schema(schema).parquet(*paths)

    def committed_run(self, name: str, prefix: str) -> str | None:
        """The committed run of ``name`` whose id starts with ``prefix``, if any."""
        runs = fs.committed_dirs(self.spark, f"{self.root}/{name}", f"run={prefix}")
        return runs[0] if runs else None

    def read_run(self, path: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def append(self, name: str, rows: DataFrame, schema: T.StructType, prefix: str = "") -> str:
        """Append ``rows`` as one committed run; returns the run folder.

        A ``prefix`` names the run after the unit of work that wrote it (a
        micro-batch), so a retry of that unit can find what was committed.
        """
        run = f"run={prefix}{uuid.uuid4().hex}"
        if name == FACTS:
            self._summarise(rows, run)
        return self._write(name, rows, schema, run)

    def _summarise(self, facts: DataFrame, run: str) -> None:
        for summary, (_, summarise) in SUMMARIES.items():
            summarise(facts).write.mode("error").parquet(f"{self.root}/{summary}/{run}")

    def _write(self, name: str, rows: DataFrame, schema: T.StructType, run: str) -> str:
        path = f"{self.root}/{name}/{run}"
        writer = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("error")
        parts = self.PARTITIONS.get(name)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)
        self.written.add(run)
        return path

    def append_for_load(self, name: str, rows: DataFrame, schema: T.StructType, load: str) -> tuple[str | None, int]:
        """Write a load's rows as a run that nobody reads before ``show``; returns the run's name and its rows.

        Without rows there is no run.
        """
        run, seen = f"{LOAD}{load}-{uuid.uuid4().hex}", Observation()
        path = self._write(name, rows.observe(seen, F.count(F.lit(1)).alias("n")), schema, run)
        n = seen.get["n"]
        if name == FACTS and n:
            self._summarise(self.read_runs(name, schema, [path]), run)
        if not n:
            self.withdraw({name: run})
        return (run if n else None), n

    def show(self, seen: claims.Claim, runs: dict[str, str], instead_of: dict[str, set[str]] | None = None) -> bool:
        """Add a load's runs, one a table, to the tables, all at once, in place of others if given.

        False, and nothing changes, if the tables are no longer those of ``seen``.
        """
        listed = {name: [r for r in old if r not in (instead_of or {}).get(name, ())] for name, old in seen.runs.items()}
        for name, run in runs.items():
            listed.setdefault(name, []).append(run)
        return claims.publish(self.spark, self.root, seen, listed)

    def withdraw(self, runs: dict[str, str]) -> None:
        """Remove runs, one a table, that the caller wrote and nobody reads."""
        for name, run in runs.items():
            for table in [name, *SUMMARIES] if name == FACTS else [name]:
                fs.remove(self.spark, f"{self.root}/{table}/{run}")
