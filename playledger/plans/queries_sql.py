"""DuckDB reference queries over the input tables. Tests compare their results with the output of the load jobs."""

from playledger.operators.queries_sql import (
    CUTOFF_EXPR,
    ALBUM_HAS_NULLS,
    ARTIST_HAS_NULLS,
    PLAY_HAS_NULLS,
    PLAY_COLUMNS,
    STORED_PLAY_COLUMNS,
    ALBUM_EXCEEDS_LIMITS,
    PLAY_EXCEEDS_LIMITS,
    WITH_FLAT_ITEMS,
    WITH_FLAT_RESPONSE_ITEMS,
    release_date_sql,
    wall_time_sql,
)

# Requires the "fetches" and "flat" CTEs. The new_* CTEs hold the rows inserted by a single load of all pages.
LOAD_CTES = f"""
kept AS (
    SELECT *,
        row_number() OVER (PARTITION BY listener_id, fetched_at, album_id ORDER BY timestamp_id DESC) = 1 AS is_album,
        row_number() OVER (PARTITION BY listener_id, fetched_at, artist_id ORDER BY timestamp_id DESC) = 1 AS is_artist
    FROM flat WHERE timestamp_id IS NULL OR timestamp_id >= {CUTOFF_EXPR}
),
flaws AS (
    SELECT listener_id, fetched_at, count(*) AS n, count(*) > count(DISTINCT [timestamp_id]) AS has_repeat,
        bool_or({PLAY_HAS_NULLS} OR (is_album AND {ALBUM_HAS_NULLS}) OR (is_artist AND {ARTIST_HAS_NULLS})) AS has_null,
        bool_or({PLAY_EXCEEDS_LIMITS} OR (is_album AND {ALBUM_EXCEEDS_LIMITS})) AS has_unfit
    FROM kept GROUP BY ALL
),
statuses AS (
    SELECT listener_id, fetched_at, coalesce(len(items), 0) AS items_read, coalesce(n, 0) AS items_kept,
        CASE WHEN items IS NULL THEN 'corrupt' WHEN n IS NULL THEN 'empty' WHEN has_repeat THEN 'duplicate_key'
            WHEN has_null THEN 'null_value' WHEN has_unfit THEN 'unfit_value' WHEN n >= 50 THEN 'saturated'
            ELSE 'ok' END AS status
    FROM fetches LEFT JOIN flaws USING (listener_id, fetched_at)
),
loading AS (SELECT * FROM kept JOIN statuses USING (listener_id, fetched_at) WHERE status IN ('saturated', 'ok')),
new_plays AS (
    SELECT DISTINCT ON (listener_id, timestamp_id) {PLAY_COLUMNS}, fetched_at
    FROM loading ANTI JOIN stored_plays USING (listener_id, timestamp_id) ORDER BY fetched_at
),
new_albums AS (
    SELECT DISTINCT ON (album_id) album_id, title, release_date, track_count, fetched_at
    FROM loading ANTI JOIN stored_albums USING (album_id) ORDER BY fetched_at, timestamp_id DESC, listener_id
),
new_artists AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_name, artist_url, fetched_at
    FROM loading ANTI JOIN stored_artists USING (artist_id) ORDER BY fetched_at, timestamp_id DESC, listener_id
)"""

WITH_LOAD = f"{WITH_FLAT_ITEMS}, {LOAD_CTES}"

INSERTED_PLAYS_SQL = (
    f"{WITH_LOAD} SELECT {STORED_PLAY_COLUMNS}, fetched_at FROM new_plays"
)

# Excludes date_time_inserted, which is the load timestamp for new plays.
PLAYS_AFTER_LOAD_SQL = f"""{WITH_LOAD}
SELECT {PLAY_COLUMNS}, false AS is_new FROM stored_plays
UNION ALL SELECT {STORED_PLAY_COLUMNS}, true FROM new_plays"""

ALBUMS_AFTER_LOAD_SQL = f"""{WITH_LOAD}
SELECT *, false AS is_new FROM stored_albums
UNION ALL SELECT album_id, title, release_date, track_count::SMALLINT, true FROM new_albums"""

ARTISTS_AFTER_LOAD_SQL = f"""{WITH_LOAD}
SELECT *, false AS is_new FROM stored_artists
UNION ALL SELECT artist_id, artist_name, artist_url, true FROM new_artists"""

PAGE_REPORT_SQL = f"""{WITH_LOAD}
SELECT listener_id, fetched_at, items_read, items_read - items_kept AS items_removed, items_kept, status,
    count(timestamp_id) AS plays_inserted
FROM statuses LEFT JOIN new_plays USING (listener_id, fetched_at) GROUP BY ALL"""

RESTART_COUNTS_SQL = f"""{WITH_LOAD},
counts (table_name, stored, inserted) AS (
    SELECT 'plays', (SELECT count(*) FROM stored_plays), (SELECT count(*) FROM new_plays)
    UNION ALL SELECT 'albums', (SELECT count(*) FROM stored_albums), (SELECT count(*) FROM new_albums)
    UNION ALL SELECT 'artists', (SELECT count(*) FROM stored_artists), (SELECT count(*) FROM new_artists)
)
SELECT table_name, stored AS rows_before, stored + IF(table_name = 'plays', 0, inserted) AS rows_at_stop,
    stored + inserted AS rows_after_restart, stored + inserted AS rows_after_repeat, stored + inserted AS distinct_keys
FROM counts"""

DAILY_RUNS_SQL = f"""{WITH_LOAD},
happenings AS (
    SELECT fetched_at, 'page' AS kind FROM statuses
    UNION ALL SELECT fetched_at, 'rejected' FROM statuses WHERE status NOT IN ('empty', 'saturated', 'ok')
    UNION ALL SELECT fetched_at, 'play' FROM new_plays
    UNION ALL SELECT fetched_at, 'album' FROM new_albums
    UNION ALL SELECT fetched_at, 'artist' FROM new_artists
)
SELECT timezone('UTC', fetched_at)::DATE AS run_date,
    count(*) FILTER (kind = 'page') AS pages, count(*) FILTER (kind = 'rejected') AS pages_rejected,
    count(*) FILTER (kind = 'play') AS plays_inserted, count(*) FILTER (kind = 'album') AS albums_inserted,
    count(*) FILTER (kind = 'artist') AS artists_inserted
FROM happenings GROUP BY ALL"""

PLAYS_INSERTED_FROM_JSON_SQL = f"""{WITH_FLAT_RESPONSE_ITEMS}, {LOAD_CTES}
SELECT {STORED_PLAY_COLUMNS}, fetched_at FROM new_plays"""

STAR_ROW_COUNTS_SQL = f"""
SELECT 'plays' AS table_name, timestamp_id::DATE AS play_date, count(*) AS row_count,
    count(*) FILTER (NOT {PLAY_HAS_NULLS} AND date_time_inserted IS NOT NULL) AS complete_rows
FROM stored_plays GROUP BY play_date
UNION ALL SELECT 'albums', NULL, count(*), count(*) FILTER (NOT {ALBUM_HAS_NULLS}) FROM stored_albums
UNION ALL SELECT 'artists', NULL, count(*), count(name || url) FROM stored_artists"""

UNSTORED_RECENT_PLAYS_SQL = f"""{WITH_FLAT_ITEMS}
SELECT DISTINCT ON (listener_id, timestamp_id) {PLAY_COLUMNS}
FROM flat ANTI JOIN stored_plays USING (listener_id, timestamp_id)
WHERE timestamp_id >= (SELECT max({CUTOFF_EXPR}) FROM play_pages) ORDER BY fetched_at, pos"""

BACKFILLED_PLAYS_SQL = f"""{WITH_FLAT_ITEMS}
SELECT DISTINCT ON (listener_id, timestamp_id) {STORED_PLAY_COLUMNS}, fetched_at
FROM flat ANTI JOIN stored_plays USING (listener_id, timestamp_id)
WHERE timestamp_id < {CUTOFF_EXPR} AND NOT {PLAY_HAS_NULLS} AND NOT {PLAY_EXCEEDS_LIMITS} ORDER BY fetched_at, pos"""

SALVAGED_PLAYS_SQL = f"""{WITH_LOAD}
SELECT DISTINCT ON (listener_id, timestamp_id) {STORED_PLAY_COLUMNS}, fetched_at
FROM kept
ANTI JOIN stored_plays USING (listener_id, timestamp_id) ANTI JOIN new_plays USING (listener_id, timestamp_id)
WHERE NOT ({PLAY_HAS_NULLS} OR {ALBUM_HAS_NULLS} OR {ARTIST_HAS_NULLS} OR {PLAY_EXCEEDS_LIMITS} OR {ALBUM_EXCEEDS_LIMITS}) ORDER BY fetched_at, pos"""

REPAIRED_DIMENSIONS_SQL = f"""{WITH_FLAT_ITEMS},
missing AS (
    SELECT 'album' AS dimension, album_id AS member_id FROM stored_plays ANTI JOIN stored_albums USING (album_id)
    UNION ALL SELECT 'artist', artist_id FROM stored_plays ANTI JOIN stored_artists USING (artist_id)
),
candidates AS (
    SELECT 'album' AS dimension, album_id AS member_id, title AS name, * FROM flat
    WHERE NOT {ALBUM_HAS_NULLS} AND NOT {ALBUM_EXCEEDS_LIMITS}
    UNION ALL SELECT 'artist', artist_id, artist_name, * FROM flat WHERE NOT {ARTIST_HAS_NULLS} AND length(artist_id) <= 22
),
winners AS (
    SELECT DISTINCT ON (dimension, member_id) dimension, member_id, name FROM candidates
    WHERE timestamp_id IS NOT NULL ORDER BY fetched_at, timestamp_id DESC, listener_id, pos
)
SELECT dimension, member_id, count(*) AS plays, name IS NOT NULL AS repaired, name
FROM missing LEFT JOIN winners USING (dimension, member_id) WHERE member_id IS NOT NULL GROUP BY ALL"""

PARSED_ALBUMS_CTES = f"""
parsed_albums AS (SELECT * REPLACE ({release_date_sql('release_date')} AS release_date) FROM staged_albums)"""
ALBUM_IS_VALID = f"(NOT {ALBUM_HAS_NULLS} AND NOT {ALBUM_EXCEEDS_LIMITS})"


def _database_counts_sql(
    table: str, staging_table: str, key: str, valid_predicate: str
) -> str:
    new_keys_sql = f"SELECT {key} FROM {staging_table} WHERE {valid_predicate} EXCEPT SELECT {key} FROM stored_{table}"
    return f"""
    SELECT '{table}' AS table_name, count(*) AS rows_staged, count(*) FILTER (NOT {valid_predicate}) AS rows_skipped,
        (SELECT count(*) FROM ({new_keys_sql})) AS rows_inserted, (SELECT count(*) FROM stored_{table}) AS rows_before
    FROM {staging_table}"""


_PLAY_IS_VALID = f"(NOT {PLAY_HAS_NULLS} AND NOT {PLAY_EXCEEDS_LIMITS})"
_ARTIST_IS_VALID = "(artist_id || name || url IS NOT NULL AND length(artist_id) <= 22)"

DATABASE_LOAD_COUNTS_SQL = f"""
WITH {PARSED_ALBUMS_CTES},
counts AS (
    {_database_counts_sql('plays', 'staged_plays', 'listener_id, timestamp_id', _PLAY_IS_VALID)}
    UNION ALL {_database_counts_sql('albums', 'parsed_albums', 'album_id', ALBUM_IS_VALID)}
    UNION ALL {_database_counts_sql('artists', 'staged_artists', 'artist_id', _ARTIST_IS_VALID)}
)
SELECT * EXCLUDE (rows_before), rows_before + rows_inserted AS rows_after FROM counts"""

STRICT_LOAD_REPORT_SQL = f"""
WITH listeners AS (
    SELECT listener_id,
        CASE WHEN count(*) > count(DISTINCT (fetched_at, timestamp_id)) THEN 'duplicate_key'
            WHEN bool_or({PLAY_HAS_NULLS}) THEN 'null_value' WHEN bool_or(timestamp_id < {CUTOFF_EXPR}) THEN 'stale'
            WHEN bool_or({PLAY_EXCEEDS_LIMITS}) THEN 'unfit_value' END AS failed_check,
        count(*) AS rows_staged
    FROM staged_plays GROUP BY listener_id
),
unseen AS (
    SELECT listener_id, timestamp_id FROM staged_plays EXCEPT SELECT listener_id, timestamp_id FROM stored_plays
)
SELECT listener_id, failed_check, rows_staged, count(timestamp_id) FILTER (failed_check IS NULL) AS plays_inserted
FROM listeners LEFT JOIN unseen USING (listener_id) GROUP BY ALL"""

ROW_OUTCOMES_SQL = f"""
WITH checked AS (
    SELECT row_id, listener_id, timestamp_id,
        CASE WHEN {PLAY_HAS_NULLS} THEN 'null_value' WHEN {PLAY_EXCEEDS_LIMITS} THEN 'unfit_value'
            WHEN timestamp_id < {CUTOFF_EXPR} THEN 'stale' WHEN is_stored THEN 'already_stored' END AS refusal
    FROM staged_plays
    LEFT JOIN (SELECT listener_id, timestamp_id, true AS is_stored FROM stored_plays) USING (listener_id, timestamp_id)
)
SELECT row_id, listener_id, timestamp_id, coalesce(
    refusal, IF(row_id = min(row_id) OVER (PARTITION BY listener_id, timestamp_id, refusal), 'inserted', 'repeat')
) AS outcome
FROM checked"""

MERGED_ALBUMS_SQL = f"""
WITH {PARSED_ALBUMS_CTES}, first_rows AS (SELECT DISTINCT ON (album_id) * FROM parsed_albums ORDER BY row_id)
SELECT *, false AS is_new FROM stored_albums
UNION ALL SELECT album_id, title, release_date, track_count::SMALLINT, true
FROM first_rows ANTI JOIN stored_albums USING (album_id) WHERE {ALBUM_IS_VALID}"""

UPSERTED_ALBUMS_SQL = f"""
WITH {PARSED_ALBUMS_CTES},
incoming AS (
    SELECT DISTINCT ON (album_id) album_id, title, release_date, track_count::SMALLINT AS track_count
    FROM parsed_albums WHERE {ALBUM_IS_VALID} ORDER BY row_id DESC
),
changes AS (SELECT * FROM incoming EXCEPT SELECT * FROM stored_albums)
SELECT *, IF(album_id IN (SELECT album_id FROM stored_albums), 'updated', 'inserted') AS action FROM changes
UNION ALL SELECT *, 'unchanged' FROM stored_albums ANTI JOIN changes USING (album_id)"""

CORRECTED_ARTIST_NAMES_SQL = f"""{WITH_FLAT_ITEMS},
votes AS (
    SELECT item.track.artists[1].id AS artist_id, item.track.artists[1].name AS credited, count(*) AS n
    FROM items GROUP BY ALL
),
winners AS (SELECT DISTINCT ON (artist_id) * FROM votes WHERE credited IS NOT NULL ORDER BY n DESC, credited)
SELECT artist_id, s.name AS old_name, coalesce(credited, s.name) AS name, url,
    coalesce(credited, s.name) IS DISTINCT FROM s.name AS changed
FROM stored_artists s LEFT JOIN winners USING (artist_id)"""

ALBUM_VERSIONS_SQL = f"""{WITH_FLAT_ITEMS},
observed AS (
    SELECT DISTINCT ON (album_id, fetched_at) item.track.album.id AS album_id, fetched_at,
        item.track.album.name AS title, item.track.album.release_date AS release_text,
        item.track.album.total_tracks AS track_count
    FROM items WHERE album_id IS NOT NULL ORDER BY listener_id, pos
),
changes AS (
    SELECT * FROM observed QUALIFY (title, release_text, track_count) IS DISTINCT FROM
        lag((title, release_text, track_count)) OVER (PARTITION BY album_id ORDER BY fetched_at)
)
SELECT album_id, (row_number() OVER w)::INT AS version, title, release_text, track_count,
    fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY album_id ORDER BY fetched_at)"""

TRACK_DIMENSION_SQL = """
SELECT track_id,
    first(track_name ORDER BY timestamp_id DESC, listener_id) FILTER (track_name IS NOT NULL) AS track_name,
    first(popularity ORDER BY timestamp_id DESC, listener_id) FILTER (popularity IS NOT NULL) AS popularity,
    first(album_id ORDER BY timestamp_id DESC, listener_id) FILTER (album_id IS NOT NULL) AS album_id,
    first(artist_id ORDER BY timestamp_id DESC, listener_id) FILTER (artist_id IS NOT NULL) AS artist_id,
    min(timestamp_id) AS first_played, max(timestamp_id) AS last_played,
    count(*) AS plays, count(DISTINCT listener_id) AS listeners
FROM stored_plays WHERE track_id IS NOT NULL GROUP BY track_id"""

TRACK_CREDITS_SQL = f"""{WITH_FLAT_ITEMS},
latest AS (
    SELECT DISTINCT ON (track_id) item.track.id AS track_id, item.track.artists AS artists FROM items
    WHERE track_id IS NOT NULL AND len(artists) > 0 ORDER BY fetched_at DESC, listener_id, pos
),
credits AS (SELECT track_id, generate_subscripts(artists, 1)::INT AS place, unnest(artists) AS credit FROM latest)
SELECT DISTINCT ON (track_id, artist_id)
    track_id, credit.id AS artist_id, place AS credit_position, credit.name AS artist_name
FROM credits WHERE artist_id IS NOT NULL ORDER BY place"""

LOAD_RECONCILIATION_SQL = f"""{WITH_LOAD},
pages_read AS (
    SELECT listener_id, count(*) AS pages,
        count(*) FILTER (status NOT IN ('empty', 'saturated', 'ok')) AS pages_rejected,
        count(*) FILTER (status = 'empty') AS pages_empty, sum(items_read)::BIGINT AS all_items,
        sum(items_read - items_kept)::BIGINT AS items_removed,
        sum(IF(status IN ('saturated', 'ok'), 0, items_kept))::BIGINT AS items_rejected
    FROM statuses GROUP BY ALL
)
SELECT listener_id, pages, pages_rejected, pages_empty, all_items AS items_read, items_removed, items_rejected,
    (SELECT count(*) FROM loading ANTI JOIN new_plays USING (listener_id, timestamp_id, fetched_at)
        WHERE listener_id = p.listener_id) AS items_known,
    (SELECT count(*) FROM new_plays WHERE listener_id = p.listener_id) AS plays_inserted,
    (SELECT count(*) FROM (SELECT listener_id FROM stored_plays UNION ALL SELECT listener_id FROM new_plays)
        WHERE listener_id = p.listener_id) AS plays_after
FROM pages_read p"""

RECOVERED_FEED_PLAYS_SQL = f"""
WITH logged AS (
    SELECT DISTINCT ON (listener_id, played_at)
        listener_id, {wall_time_sql('played_at')} AS timestamp_id, track_id, artist_id
    FROM play_log WHERE played_at IS NOT NULL ORDER BY received_at, log_id
),
lost AS (
    SELECT * FROM logged l ANTI JOIN stored_plays USING (listener_id, timestamp_id)
    WHERE timestamp_id < (SELECT max(timestamp_id) FROM stored_plays WHERE listener_id = l.listener_id)
),
donors AS (FROM stored_plays WHERE track_name IS NOT NULL AND popularity IS NOT NULL AND length(album_id) <= 22),
completed AS (
    SELECT DISTINCT ON (l.listener_id, l.timestamp_id)
        l.listener_id, l.timestamp_id, track_name, popularity, l.track_id, album_id, l.artist_id
    FROM lost l LEFT JOIN donors d ON l.track_id = d.track_id
    ORDER BY abs(epoch_us(l.timestamp_id) - epoch_us(d.timestamp_id)), d.timestamp_id, d.listener_id
)
SELECT *, NOT ({PLAY_HAS_NULLS} OR {PLAY_EXCEEDS_LIMITS}) AS recovered FROM completed"""

DAILY_SUMMARY_SQL = """
WITH dated AS (SELECT *, timestamp_id::DATE AS play_date, date_time_inserted::DATE AS load_date FROM stored_plays),
replayed AS (SELECT DISTINCT load_date FROM dated WHERE load_date IS NOT NULL ORDER BY 1 DESC LIMIT 7),
refreshes AS (SELECT play_date, max(load_date) AS refreshed_on FROM dated JOIN replayed USING (load_date) GROUP BY ALL)
SELECT play_date, artist_id, count(*) AS plays, count(DISTINCT listener_id) AS listeners, refreshed_on
FROM dated LEFT JOIN refreshes USING (play_date) GROUP BY ALL"""

ERASURE_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, listener_id, listener_id % 7 = 0 AS erased, count(*) AS rows_before,
        count(*) FILTER (listener_id % 7 != 0) AS rows_after
    FROM {table} GROUP BY listener_id"""
    for table in (
        "stored_plays",
        "staged_plays",
        "play_log",
        "play_pages",
        "raw_responses",
    )
)
