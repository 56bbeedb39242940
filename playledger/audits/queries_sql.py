"""What the audits return, stated in plain DuckDB SQL over the input tables. The tests compare the two."""

from playledger.operators.queries_sql import (
    CUTOFF_EXPR,
    DISTINCT_PAGES_CTES,
    PLAY_HAS_NULLS,
    WITH_FLAT_ITEMS,
    instant_sql,
    key_and_null_checks_sql,
    wall_time_sql,
)

RESPONSES_CTES = r"""
documents AS (SELECT DISTINCT *, IF(json_valid(body), body, NULL) AS document FROM raw_responses),
answers AS (
    SELECT listener_id, fetched_at, document,
        CASE WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'no_body'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(document, '$.items') = 'ARRAY' THEN 'page'
            WHEN json_type(document, '$.error') != 'NULL' THEN 'service_error' ELSE 'no_items' END AS outcome
    FROM documents
)"""

RESPONSE_OUTCOMES_SQL = f"""
WITH {RESPONSES_CTES}
SELECT listener_id, fetched_at, outcome,
    IF(outcome = 'page', json_array_length(document, '$.items')::INT, NULL) AS item_count,
    list_max([{instant_sql('t')} FOR t IN json_extract_string(document, '$.items[*].played_at')]) AS newest_played_at
FROM answers"""

FIELD_PROFILE_SQL = f"""
WITH {RESPONSES_CTES},
tracks AS (SELECT *, unnest(json_extract(document, '$.items[*].track')) AS track FROM answers WHERE outcome = 'page'),
members AS (
    SELECT listener_id, fetched_at, unnest(json_keys(track)) AS member, lower(unnest(json_type(track, '$.*'))) AS kind
    FROM tracks WHERE json_type(track) = 'OBJECT'
)
SELECT member,
    CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
        ELSE kind END AS json_type,
    count(*) AS occurrences, count(DISTINCT (listener_id, fetched_at)) AS responses,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members GROUP BY ALL"""

PLAY_BATCH_REPORT_SQL = f"""
WITH counted AS (
    SELECT listener_id, fetched_at, count(*) AS row_count, count(*) - count(DISTINCT [timestamp_id]) AS duplicate_keys,
        count(*) FILTER ({PLAY_HAS_NULLS}) AS null_rows, count(*) FILTER (timestamp_id < {CUTOFF_EXPR}) AS stale_rows
    FROM staged_plays GROUP BY ALL
)
SELECT *, CASE WHEN duplicate_keys > 0 THEN 'duplicate_key' WHEN null_rows > 0 THEN 'null_value'
    WHEN stale_rows > 0 THEN 'stale' WHEN row_count >= 50 THEN 'saturated' ELSE 'ok' END AS status
FROM counted"""

DIMENSION_BATCH_REPORT_SQL = f"""
{key_and_null_checks_sql('staged_albums', 'album_id', 'album_id', 'title', 'release_date', 'track_count')}
UNION ALL {key_and_null_checks_sql('staged_artists', 'artist_id', 'artist_id', 'name', 'url')}"""

KEY_VIOLATIONS_SQL = """
WITH all_rows (table_name, listener_id, timestamp_id, member_id, is_stored) AS (
    SELECT 'plays', listener_id, timestamp_id, NULL::VARCHAR, true FROM stored_plays
    UNION ALL SELECT 'plays', listener_id, timestamp_id, NULL, false FROM staged_plays
    UNION ALL SELECT 'albums', NULL, NULL, album_id, true FROM stored_albums
    UNION ALL SELECT 'albums', NULL, NULL, album_id, false FROM staged_albums
    UNION ALL SELECT 'artists', NULL, NULL, artist_id, true FROM stored_artists
    UNION ALL SELECT 'artists', NULL, NULL, artist_id, false FROM staged_artists
)
SELECT table_name, listener_id, timestamp_id, member_id,
    IF(timestamp_id IS NULL AND member_id IS NULL, 'null_key', 'repeated_key') AS problem,
    count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS staged_rows
FROM all_rows GROUP BY ALL HAVING count(*) > 1 OR problem = 'null_key'"""

ORPHAN_PLAYS_SQL = """
SELECT date_time_inserted::DATE AS load_date, count(*) AS plays,
    count(p.album_id) - count(b.album_id) AS album_orphans, count(p.artist_id) - count(a.artist_id) AS artist_orphans,
    count(*) - count(p.album_id || p.artist_id) AS null_references, count(b.album_id || a.artist_id) AS fully_joined
FROM stored_plays p
LEFT JOIN stored_albums b ON b.album_id = p.album_id LEFT JOIN stored_artists a ON a.artist_id = p.artist_id
GROUP BY ALL"""

LOGGED_PLAYS_CTES = """
logged AS (
    SELECT DISTINCT ON (listener_id, played_at) * FROM play_log WHERE played_at IS NOT NULL ORDER BY received_at, log_id
)"""

LATEST_PLAYS_SQL = f"""
WITH {LOGGED_PLAYS_CTES}
SELECT listener_id, (row_number() OVER (PARTITION BY listener_id ORDER BY played_at DESC))::INT AS recency,
    played_at, track_id, artist_id
FROM logged QUALIFY recency <= 50"""

CYCLE_COVERAGE_SQL = f"""
WITH {LOGGED_PLAYS_CTES}
SELECT listener_id, timezone('UTC', played_at)::DATE AS cycle_date, count(*) AS plays,
    greatest(count(*) - 50, 0) AS plays_beyond_cap, count(*) >= 50 AS saturated
FROM logged GROUP BY ALL"""

RECONCILED_PLAYS_SQL = f"""
WITH {LOGGED_PLAYS_CTES},
feed AS (SELECT listener_id, {wall_time_sql('played_at')} AS timestamp_id, true AS is_logged FROM logged),
states AS (
    SELECT listener_id, timestamp_id,
        CASE WHEN is_logged IS NULL THEN 'unlogged' WHEN is_stored THEN 'matched'
            WHEN timestamp_id < max(IF(is_stored, timestamp_id, NULL)) OVER (PARTITION BY listener_id) THEN 'lost'
            ELSE 'pending' END AS state
    FROM feed FULL JOIN (SELECT *, true AS is_stored FROM stored_plays) USING (listener_id, timestamp_id)
)
SELECT listener_id, timestamp_id::DATE AS play_date,
    count(*) FILTER (state = 'matched') AS matched, count(*) FILTER (state = 'lost') AS lost,
    count(*) FILTER (state = 'pending') AS pending, count(*) FILTER (state = 'unlogged') AS unlogged
FROM states WHERE timestamp_id BETWEEN (SELECT min(timestamp_id) FROM feed) AND (SELECT max(timestamp_id) FROM feed)
GROUP BY ALL"""

POLLING_GAPS_SQL = f"""
WITH {DISTINCT_PAGES_CTES},
gaps AS (
    SELECT listener_id, fetched_at,
        lag(fetched_at) OVER (PARTITION BY listener_id ORDER BY fetched_at) AS previous_fetched_at,
        list_min([{instant_sql('i.played_at')} FOR i IN items]) AS oldest_played_at,
        epoch_us(fetched_at) - epoch_us(previous_fetched_at) > 86400000000 AS window_gap,
        coalesce(len(items) >= 50 AND oldest_played_at > previous_fetched_at, false) AS cap_gap
    FROM fetches WHERE items IS NOT NULL
)
SELECT * FROM gaps WHERE window_gap OR cap_gap"""

_FORWARD_PLAY_COUNTS_SQL = ", ".join(
    f"count(*) OVER (w RANGE BETWEEN CURRENT ROW AND {hours * 3_600_000_000 - 1} FOLLOWING) AS peak_{hours}h"
    for hours in (24, 12, 6, 3, 1)
)

POLLING_RECOMMENDATION_SQL = f"""
WITH {LOGGED_PLAYS_CTES},
ahead AS (
    SELECT listener_id, {_FORWARD_PLAY_COUNTS_SQL} FROM logged WINDOW w AS (PARTITION BY listener_id ORDER BY epoch_us(played_at))
),
peaks AS (SELECT listener_id, max(COLUMNS('^peak_')) FROM ahead GROUP BY listener_id)
SELECT *, CASE WHEN peak_24h <= 50 THEN 24 WHEN peak_12h <= 50 THEN 12 WHEN peak_6h <= 50 THEN 6
    WHEN peak_3h <= 50 THEN 3 WHEN peak_1h <= 50 THEN 1 END AS advised_hours
FROM peaks"""

ITEM_ERROR_PROFILE_SQL = f"""{WITH_FLAT_ITEMS},
texts AS (
    SELECT listener_id, fetched_at, COLUMNS(* EXCLUDE (listener_id, fetched_at, pos))::VARCHAR
    FROM flat WHERE timestamp_id IS NULL OR timestamp_id >= {CUTOFF_EXPR}
)
SELECT timezone('UTC', fetched_at)::DATE AS fetch_date, field, IF(text IS NULL, 'null_value', 'unfit_value') AS flaw,
    count(*) AS items, count(DISTINCT (listener_id, fetched_at)) AS pages
FROM texts UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (listener_id, fetched_at))))
WHERE text IS NULL OR (field IN ('track_id', 'album_id', 'artist_id') AND length(text) > 22)
    OR (field IN ('popularity', 'track_count') AND TRY_CAST(text AS SMALLINT) IS NULL)
GROUP BY ALL"""

FEED_HEALTH_SQL = """
WITH plays AS (
    SELECT played_at, count(DISTINCT log_id) AS messages, count(DISTINCT track_id) AS tracks,
        epoch_us(min(received_at)) - epoch_us(played_at) AS delay
    FROM play_log WHERE played_at IS NOT NULL GROUP BY listener_id, played_at
)
SELECT timezone('UTC', played_at)::DATE AS play_date, count(*) AS plays, count(*) FILTER (messages > 1) AS resent,
    count(*) FILTER (tracks > 1) AS conflicting, count(*) FILTER (delay > 86400000000) AS late,
    count(*) FILTER (delay < 0) AS early
FROM plays GROUP BY ALL"""

SHARED_ACCOUNT_SIGNS_SQL = """
WITH pauses AS (
    SELECT listener_id, timestamp_id - lag(timestamp_id) OVER (PARTITION BY listener_id ORDER BY timestamp_id) AS pause
    FROM stored_plays
)
SELECT listener_id, count(*) AS plays, count(*) FILTER (pause < INTERVAL 30 SECOND) AS crowded_plays,
    crowded_plays / plays AS crowded_share
FROM pauses GROUP BY listener_id"""
