"""Live ball feed: Structured Streaming jobs over the ``ball_feed`` table.

The feed carries one event per bowled ball (``new``), its corrections (``fix``) and
withdrawals (``void``). Events can be delivered twice or arrive hours late. The streaming jobs
turn it into three stored logs, each exactly once across restarts:

* ``events``: one row per event id, the copy received first (streaming aggregate keyed by
  event id);
* ``versions``: the current version of every ball, i.e. its event with the largest event id
  (streaming aggregate keyed by the ball);
* ``windows``: runs and balls per match in five-minute event-time windows, each window
  emitted once when the watermark closes it (append mode).

Each micro-batch is written by ``foreachBatch`` into its own ``batch_id=<n>`` folder, and the
query checkpoint records which batches committed. The keyed aggregates run in update mode, so a
log holds, per key, one row for every batch in which the key changed; readers reduce it to one row
per key. A batch that is replayed after a failure adds the same rows again, which the reduction
absorbs. After ``COMPACT_AFTER`` batches the reduced log is stored, and later readers start from
there. The live reports are plain aggregates over those reductions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions import credited_wicket, legal_ball, r2
from crease.sources import versions
from crease.sources.tables import BALL_FEED, BALL_KEY, FEED_COLUMNS, FEED_SCHEMA
from crease.workspace import work_folder

# Events received more than this long after the ball was bowled are late for the windows.
LATE_AFTER = "10 minutes"
LATE_AFTER_MICROS = 10 * 60 * 1_000_000
WATERMARK = "20 minutes"
WINDOW = "5 minutes"

# Batches that a log may gather before its reduced state is stored.
COMPACT_AFTER = 50

# The merged ball table is replaced in parts, each with the matches of one hash value.
MERGE_PARTS = 1024

WINDOW_SCHEMA = "match_id bigint, window_start timestamp, balls bigint, runs bigint, wickets bigint"


def feed_source(location: str) -> str:
    """Streaming source path of the feed table of ``location``.

    The pattern matches exactly ``ball_feed.parquet``, whether that is one file or a folder of
    part files (a file stream needs a folder or a glob, not a single file path).
    """
    return f"{location.rstrip('/')}/{BALL_FEED}.parque[t]"


def feed_state(spark: SparkSession, location: str, out: str | None = None) -> str:
    """State folder for the feed of ``location``: logs and checkpoints live here.

    The folder name includes a digest of the location, so two feeds never share a checkpoint.
    """
    return work_folder(spark, "live", out, key=location)


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as an unbounded DataFrame with its fixed schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _batch_writer(log: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{log}/batch_id={batch_id}")

    return write


# State store used for the feed's keyed state (one key per event id or ball, kept for good):
# RocksDB holds it on local disk, outside the executor heap.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def stream_session(spark: SparkSession) -> SparkSession:
    """A session for the feed's queries, with the settings of ``spark`` and RocksDB state.

    A state store that ``spark`` chose itself is kept. Other jobs in ``spark`` see no change.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and session.conf.isModifiable(key):
            session.conf.set(key, value)
    if session.conf.get(STATE_STORE_CONF, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        session.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    return session


def _run(stream: DataFrame, mode: str, folder: str) -> None:
    """Run ``stream`` over everything available now, into ``<folder>/log``, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(_batch_writer(f"{folder}/log"))
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_log(spark: SparkSession, folder: str, schema: str, reduced: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A log reduced to one row per key: its stored state, if any, and the batches since then."""
    base, columns = f"{folder}/base", [field.split()[0] for field in schema.split(", ")]
    stored = versions.listed_parts(spark, base).first()
    log = versions.read_if_stored(spark, f"{folder}/log", f"{schema}, batch_id bigint")
    if stored:
        log = log.filter(F.col("batch_id") > int(stored["digest"]))
        return reduced(log.select(*columns).unionByName(versions.current_rows(spark, base).select(*columns)))
    return reduced(log.select(*columns))


def compact(spark: SparkSession, folder: str, schema: str, reduced: Callable[[DataFrame], DataFrame], after: int = COMPACT_AFTER) -> None:
    """Store the reduced log once more than ``after`` batches have come since the last time."""
    stored = versions.listed_parts(spark, f"{folder}/base").first()
    last = versions.read_if_stored(spark, f"{folder}/log", f"{schema}, batch_id bigint").agg(F.max("batch_id")).first()[0]
    if last is not None and last - (int(stored["digest"]) if stored else -1) > after:
        whole = spark.createDataFrame([("log", str(last))], "part string, digest string")
        rows = _read_log(spark, folder, schema, reduced).withColumn("part", F.lit("log"))
        versions.replace_parts(whole, lambda _: rows, f"{folder}/base")


# Distinct events


def dedup_events_stream(feed: DataFrame) -> DataFrame:
    """Per event id, the copy with the earliest ``received_at`` (update mode aggregate)."""
    first = F.min_by(F.struct(*FEED_COLUMNS), "received_at").alias("event")
    return feed.groupBy("event_id").agg(first).select("event.*")


def run_event_dedup(spark: SparkSession, location: str, state: str) -> None:
    feed = read_feed_stream(stream_session(spark), feed_source(location))
    _run(dedup_events_stream(feed), "update", f"{state}/events")
    compact(spark, f"{state}/events", FEED_SCHEMA, dedup_events_stream)


def distinct_events(spark: SparkSession, state: str) -> DataFrame:
    """The event log reduced to one row per event id: its earliest-received copy."""
    return _read_log(spark, f"{state}/events", FEED_SCHEMA, dedup_events_stream)


# Current ball versions


def _latest_version():
    """The event with the largest event id; among its copies, the one received first."""
    recency = F.struct(F.col("event_id"), -F.unix_micros("received_at"))
    return F.max_by(F.struct(*FEED_COLUMNS), recency).alias("version")


def ball_versions_stream(feed: DataFrame) -> DataFrame:
    """Per ball, its current version (update mode aggregate)."""
    return feed.groupBy(*BALL_KEY).agg(_latest_version()).select("version.*")


def run_ball_versions(spark: SparkSession, location: str, state: str) -> None:
    feed = read_feed_stream(stream_session(spark), feed_source(location))
    _run(ball_versions_stream(feed), "update", f"{state}/versions")
    compact(spark, f"{state}/versions", FEED_SCHEMA, ball_versions_stream)


def current_versions(spark: SparkSession, state: str) -> DataFrame:
    """Current version of every ball seen in the feed, voids included."""
    return _read_log(spark, f"{state}/versions", FEED_SCHEMA, ball_versions_stream)


def present_balls(spark: SparkSession, state: str) -> DataFrame:
    """Balls whose current version is not a withdrawal."""
    return current_versions(spark, state).filter(F.col("change") != F.lit("void"))


# Event-time windows


def _on_time() -> Column:
    return (F.col("change") == F.lit("new")) & (F.col("received_at") <= F.col("event_time") + F.expr(f"INTERVAL {LATE_AFTER}"))


def _by_window(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("match_id", F.window("event_time", WINDOW))
        .agg(
            F.count(F.lit(1)).alias("balls"),
            F.sum("total_runs").cast("bigint").alias("runs"),
            F.sum("is_wicket").cast("bigint").alias("wickets"),
        )
        .select("match_id", F.col("window.start").alias("window_start"), "balls", "runs", "wickets")
    )


def run_rate_windows_stream(feed: DataFrame) -> DataFrame:
    """Runs, balls and wickets per match and five-minute window of on-time ``new`` events."""
    # Twice the lateness: what is late is decided by the exact test, never by the watermark.
    marked = feed.withWatermark("event_time", WATERMARK)
    return _by_window(marked.filter(F.coalesce(_on_time(), F.lit(False))).dropDuplicates(["event_id", "event_time"]))


def _each_window(windows: DataFrame) -> DataFrame:
    """Closed windows once each, also those that a replayed batch wrote again."""
    return windows.dropDuplicates(["match_id", "window_start"])


def run_rate_windows(spark: SparkSession, location: str, state: str) -> DataFrame:
    """Run the window stream and return every window, those still open included.

    The stream emits a window for good once the watermark has passed it. The windows after that
    are worked out from the newest part of the feed as they stand now; a later run replaces them.
    """
    folder = f"{state}/rate_windows"
    _run(run_rate_windows_stream(read_feed_stream(stream_session(spark), feed_source(location))), "append", folder)
    compact(spark, folder, WINDOW_SCHEMA, _each_window)
    closed = _read_log(spark, folder, WINDOW_SCHEMA, _each_window)
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{location.rstrip('/')}/{BALL_FEED}.parquet")
    newest = feed.agg(F.date_trunc("hour", F.max("event_time") - F.expr(f"INTERVAL {WATERMARK}")).alias("since"))
    since = newest.first()["since"]
    recent = feed.filter(F.col("event_time") >= F.lit(since)) if since else feed
    now = _by_window(recent.filter(_on_time()).dropDuplicates(["event_id", "event_time"]))
    return closed.unionByName(now.join(closed, ["match_id", "window_start"], "left_anti"))


# Reports over the reduced logs


def innings_scores(balls: DataFrame) -> DataFrame:
    """Score of every innings with a present ball: runs, wickets, balls, legal balls, last ball time."""
    return balls.groupBy("match_id", "inning").agg(
        F.sum("total_runs").cast("bigint").alias("runs"),
        F.count_if(F.col("is_wicket") == 1).alias("wickets"),
        F.count(F.lit(1)).alias("balls"),
        F.count_if(legal_ball()).alias("legal_balls"),
        F.max("event_time").alias("last_event_time"),
    )


def bowler_figures(balls: DataFrame) -> DataFrame:
    """Figures per match and bowler over present balls: balls, runs conceded, wickets, economy."""
    return (
        balls.groupBy("match_id", "bowler")
        .agg(
            F.count(F.lit(1)).alias("balls"),
            F.sum("total_runs").cast("bigint").alias("runs_conceded"),
            F.count_if(credited_wicket()).alias("wickets"),
        )
        .withColumn("economy", r2("runs_conceded", "balls", 6))
    )


def late_feed_events(feed: DataFrame) -> DataFrame:
    """Per match: distinct events, events received more than ten minutes late, largest delay.

    A batch report over the stored feed: each event counts once, with its earliest copy.
    """
    first = F.min_by(F.struct("match_id", "event_time", "received_at"), "received_at").alias("first")
    events = feed.groupBy("event_id").agg(first).select("first.*")
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    return (
        events.withColumn("delay", delay)
        .groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("delay") > LATE_AFTER_MICROS).alias("late_events"),
            F.max("delay").alias("max_delay"),
        )
        .select(
            "match_id",
            "events",
            "late_events",
            F.floor(F.col("max_delay").cast("decimal(20,0)") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )


def merge_into_deliveries(deliveries: DataFrame, current: DataFrame) -> DataFrame:
    """The ball table with the feed applied: fed balls replaced by their current version.

    Every stored row of a ball that the feed mentions is dropped (all copies), and the ball's
    current version is added unless it is a withdrawal. Other rows, repeats included, stay.
    """
    kept = deliveries.join(current.select(*BALL_KEY), list(BALL_KEY), "left_anti").select(*deliveries.columns)
    replacements = current.filter(F.col("change") != F.lit("void")).select(
        *[
            F.lit(None).cast("string").alias(c) if c in ("batting_team", "bowling_team", "fielder") else F.col(c)
            for c in deliveries.columns
        ]
    )
    return kept.unionByName(replacements)


def store_merged(deliveries: DataFrame, current: DataFrame, table: str) -> None:
    """Bring the merged ball table ``table`` up to date with the feed's ``current`` versions.

    Only parts whose matches have new events are written, unless the files of the ball table have
    changed since the last time. The result is read with ``versions.current_rows``.
    """
    spark = deliveries.sparkSession
    part = F.pmod(F.xxhash64("match_id"), F.lit(MERGE_PARTS)).cast("string")

    def checksum(*columns: str) -> Column:
        return F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))

    files = deliveries.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    source = files.agg(checksum("file_path", "file_size", "file_modification_time")).first()[0]
    fed = current.groupBy(part.alias("part")).agg(checksum(*current.columns).alias("events"))
    every = spark.range(MERGE_PARTS).select(F.col("id").cast("string").alias("part"))
    digests = every.join(fed, "part", "left").select("part", F.concat_ws(":", F.lit(str(source)), "events").alias("digest"))

    def rows_of(changed: DataFrame) -> DataFrame:
        balls, events = (rows.withColumn("part", part).join(changed, "part", "left_semi") for rows in (deliveries, current))
        return merge_into_deliveries(balls, events)

    versions.replace_parts(digests, rows_of, table)


# The final results of the live reports in DuckDB SQL over the stored feed, as an independent
# statement of what the streams must converge to.
_CURRENT_SQL = """
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY match_id, inning, over_number, ball
                               ORDER BY event_id DESC, received_at) AS r
  FROM ball_feed)
WHERE r = 1
"""

_PRESENT_SQL = f"SELECT * FROM ({_CURRENT_SQL}) WHERE change <> 'void'"

LIVE_BALL_DEDUP_SQL = f"""
SELECT {', '.join(FEED_COLUMNS)}
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at) AS r FROM ball_feed)
WHERE r = 1
"""

LIVE_INNINGS_SCORES_SQL = f"""
SELECT match_id, inning, CAST(SUM(total_runs) AS BIGINT) AS runs, COUNT(*) FILTER (WHERE is_wicket = 1) AS wickets,
       COUNT(*) AS balls, COUNT(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs'))
         AS legal_balls, MAX(event_time) AS last_event_time
FROM ({_PRESENT_SQL}) GROUP BY match_id, inning
"""

LIVE_BOWLER_FIGURES_SQL = f"""
SELECT match_id, bowler, balls, runs_conceded, wickets, CAST((200 * 6 * CAST(runs_conceded AS HUGEINT) + balls)
       // (2 * balls) AS DOUBLE) / 100 AS economy
FROM (SELECT match_id, bowler, COUNT(*) AS balls, CAST(SUM(total_runs) AS BIGINT) AS runs_conceded,
             COUNT(*) FILTER (WHERE is_wicket = 1 AND dismissal_kind IS NOT NULL
                              AND dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field'))
               AS wickets
      FROM ({_PRESENT_SQL}) GROUP BY match_id, bowler)
"""

LIVE_RUN_RATE_WINDOWS_SQL = f"""
SELECT match_id, time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start, COUNT(*) AS balls,
       CAST(SUM(total_runs) AS BIGINT) AS runs, CAST(SUM(is_wicket) AS BIGINT) AS wickets
FROM ({LIVE_BALL_DEDUP_SQL})
WHERE change = 'new' AND received_at <= event_time + INTERVAL 10 MINUTES
GROUP BY ALL
"""

LATE_FEED_EVENTS_SQL = f"""
SELECT match_id, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > {LATE_AFTER_MICROS}) AS late_events,
       CAST(floor(MAX(epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM ({LIVE_BALL_DEDUP_SQL}) GROUP BY match_id
"""

FEED_MERGE_INTO_DELIVERIES_SQL = f"""
SELECT * FROM deliveries d
WHERE NOT EXISTS (SELECT 1 FROM ball_feed f WHERE f.match_id = d.match_id AND f.inning = d.inning
                  AND f.over_number = d.over_number AND f.ball = d.ball)
UNION ALL
SELECT match_id, inning, NULL AS batting_team, NULL AS bowling_team, over_number, ball, batter, bowler, non_striker,
       batsman_runs, extra_runs, total_runs, extras_type, is_wicket, player_dismissed, dismissal_kind, NULL AS fielder
FROM ({_PRESENT_SQL})
"""

LIVE_SEASON_SUMMARY_SQL = f"""
SELECT m.season, COUNT(DISTINCT m.id) AS total_matches, CAST(SUM(d.total_runs) AS BIGINT) AS total_runs,
       CAST((200 * CAST(SUM(d.total_runs) AS HUGEINT) + COUNT(DISTINCT m.id)) // (2 * COUNT(DISTINCT m.id)) AS DOUBLE)
         / 100 AS avg_runs_per_match,
       COUNT(*) FILTER (WHERE d.batsman_runs = 6) AS total_sixes, COUNT(*) FILTER (WHERE d.batsman_runs = 4) AS total_fours,
       COUNT(*) FILTER (WHERE d.is_wicket = 1) AS total_wickets
FROM matches m JOIN ({FEED_MERGE_INTO_DELIVERIES_SQL}) d ON m.id = d.match_id
GROUP BY m.season
"""
