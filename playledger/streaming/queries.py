"""Entry points that run the streaming jobs on the input tables in a data directory.

Each input is replayed as a file stream in arrival order, and the job is restarted between micro-batches. Output tables
and checkpoints are written to a new directory under ``spark.checkpoint.dir``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.inputs import read_input, read_stored
from playledger.sources.star import ensure_tables
from playledger.streaming import ingest, views
from playledger.streaming.runner import ResponseArrivals, Arrivals, replay
from playledger.workspace import make_unique_path


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pages into the existing star schema as they land, and return the inserted plays."""
    star = ensure_tables(
        spark, make_unique_path(spark, "star"), read_stored(spark, data_dir)
    )
    start_query = partial(
        ingest.ingest_stream, star=star, checkpoint=f"{star.location}/_progress"
    )
    replay(start_query, pages=_read_page_arrivals(spark, data_dir))
    return star.loaded_plays()


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw JSON responses into the existing star schema as they land, and return the inserted plays."""
    star = ensure_tables(
        spark, make_unique_path(spark, "star"), read_stored(spark, data_dir)
    )
    responses = ResponseArrivals(
        read_input(spark, data_dir, "raw_responses"), "fetched_at"
    )
    replay(partial(ingest.ingest_responses, star=star), responses=responses)
    return star.loaded_plays()


def stream_dedup_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to one row per play, excluding events that arrive more than a day late."""
    job = ingest.FeedPlays(spark, make_unique_path(spark, "live"))
    replay(job.start, feed=_read_feed_arrivals(spark, data_dir))
    return job.read()


def stream_cap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival time of each listener's 50th play per UTC date, at which point an extra fetch is due."""
    job = ingest.CapAlerts(spark, make_unique_path(spark, "live"))
    replay(job.start, feed=_read_feed_arrivals(spark, data_dir))
    return job.read()


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed, updating listening sessions as out-of-order plays arrive."""
    job = views.LiveSessions(spark, make_unique_path(spark, "live"))
    replay(job.start, feed=_read_feed_arrivals(spark, data_dir))
    return job.table.read()


def stream_trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artists per 24-hour window, sliding every six hours."""
    job = views.TrendingArtists(spark, make_unique_path(spark, "live"))
    replay(job.start, feed=_read_feed_arrivals(spark, data_dir))
    return job.read(read_input(spark, data_dir, "stored_artists"))


def stream_listener_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's current play count, first and last play times, and last track."""
    job = views.ListenerTotals(spark, make_unique_path(spark, "live"))
    replay(job.start, feed=_read_feed_arrivals(spark, data_dir))
    return job.table.read()


def stream_match_plays_to_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feed play, return how many fetches captured it within 24 hours and the time of the first one."""
    job = views.PlayCaptures(spark, make_unique_path(spark, "live"))
    replay(
        job.start,
        feed=_read_feed_arrivals(spark, data_dir),
        pages=_read_page_arrivals(spark, data_dir),
    )
    return job.table.read()


def _read_feed_arrivals(spark: SparkSession, data_dir: str) -> Arrivals:
    return Arrivals(read_input(spark, data_dir, "play_log"), "received_at")


def _read_page_arrivals(spark: SparkSession, data_dir: str) -> Arrivals:
    return Arrivals(read_input(spark, data_dir, "play_pages"), "fetched_at")
