"""Batch equivalents of the streaming jobs in DuckDB SQL, used by the tests to verify each job's final output."""

from playledger.operators.queries_sql import instant_sql

WITH_ON_TIME_PLAYS = """
WITH on_time AS (SELECT * FROM play_log WHERE epoch_us(received_at) - epoch_us(played_at) <= 86400000000),
plays AS (SELECT DISTINCT ON (listener_id, played_at) * FROM on_time ORDER BY received_at, log_id)"""

DEDUP_PLAYS_SQL = f"""{WITH_ON_TIME_PLAYS}
SELECT listener_id, played_at, log_id, received_at, track_id, artist_id FROM plays"""

CAP_ALERTS_SQL = f"""{WITH_ON_TIME_PLAYS}
SELECT listener_id, timezone('UTC', played_at)::DATE AS cycle_date, received_at AS alerted_at
FROM plays QUALIFY row_number() OVER (PARTITION BY listener_id, cycle_date ORDER BY received_at) = 50"""

LIVE_SESSIONS_SQL = f"""{WITH_ON_TIME_PLAYS},
marked AS (
    SELECT *, coalesce(epoch_us(played_at) - epoch_us(lag(played_at) OVER w) >= 1800000000, true) AS starts
    FROM plays WINDOW w AS (PARTITION BY listener_id ORDER BY played_at)
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY listener_id ORDER BY played_at) AS number FROM marked)
SELECT listener_id, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS plays
FROM numbered GROUP BY listener_id, number"""

TRENDING_ARTISTS_SQL = f"""{WITH_ON_TIME_PLAYS},
windowed AS (
    SELECT to_timestamp((floor(epoch(played_at) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start, artist_id
    FROM (SELECT DISTINCT listener_id, played_at, artist_id FROM on_time WHERE artist_id IS NOT NULL)
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist_id))::INT AS rank,
    artist_id, name AS artist_name, count(*) AS plays
FROM windowed LEFT JOIN stored_artists USING (artist_id) GROUP BY window_start, artist_id, name QUALIFY rank <= 10"""

LISTENER_TOTALS_SQL = f"""{WITH_ON_TIME_PLAYS}
SELECT listener_id, count(*) AS plays, min(played_at) AS first_played_at, max(played_at) AS last_played_at,
    first(track_id ORDER BY played_at DESC) AS last_track_id
FROM plays GROUP BY listener_id"""

PLAY_CAPTURES_SQL = f"""{WITH_ON_TIME_PLAYS},
captures AS (
    SELECT DISTINCT listener_id, fetched_at, {instant_sql('item.played_at')} AS played_at
    FROM (SELECT listener_id, fetched_at, unnest(items) AS item FROM play_pages)
    WHERE epoch_us(fetched_at) - epoch_us(played_at) BETWEEN 0 AND 86400000000
)
SELECT listener_id, played_at, count(fetched_at) AS capturing_pages, min(fetched_at) AS first_captured_at
FROM plays LEFT JOIN captures USING (listener_id, played_at) GROUP BY ALL"""
