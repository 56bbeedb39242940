"""What the building blocks compute, stated in plain DuckDB SQL over the input tables. The tests compare the two.

The ``*_CTES`` fragments are also the start of the statements in the other packages.
"""


def instant_sql(text: str) -> str:
    """The SQL for a readable play time as an instant, else null."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    return f"IF(regexp_full_match({text}, '{pattern}') AND {text} >= '0001', TRY_CAST({text} AS TIMESTAMPTZ), NULL)"


def release_date_sql(text: str) -> str:
    """The SQL for a readable release date as a date, else null."""
    readable = (
        rf"regexp_full_match({text}, '\d\d\d\d(-\d\d)?(-\d\d)?') AND {text} >= '0001'"
    )
    return f"IF({readable}, TRY_CAST(left({text} || '-01-01', 10) AS DATE), NULL)"


def wall_time_sql(instant: str) -> str:
    """The SQL for an instant as wall time at UTC-7."""
    return f"(timezone('UTC', {instant}) - INTERVAL 7 HOUR)"


def key_and_null_checks_sql(table: str, key: str, *columns: str) -> str:
    """The SQL for a report on whether ``key`` is unique in ``table`` and each of ``columns`` is free of nulls."""
    checks = [("unique", key, f"count(*) - count(DISTINCT row({key}))")]
    checks += [
        ("not_null", column, f"count(*) - count({column})") for column in columns
    ]
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{name}' AS check_name, '{column}' AS column_name, count(*) AS rows_checked,
            {violations} AS violations, IF({violations} > 0, 'fail', 'pass') AS status
        FROM {table}""" for name, column, violations in checks)


def json_string_sql(path: str) -> str:
    """The SQL for the member at ``path`` of the JSON value ``i`` if it is a string, else null."""
    return f"IF(json_type(i, '{path}') = 'VARCHAR', i ->> '{path}', NULL)"


def _json_integer_sql(path: str) -> str:
    nearest = f"least(greatest(TRY_CAST(i ->> '{path}' AS BIGINT), -2147483647), 2147483647)::INT"
    return f"IF(json_type(i, '{path}') IN ('BIGINT', 'UBIGINT'), {nearest}, NULL)"


CUTOFF_EXPR = f"({wall_time_sql('fetched_at')} - INTERVAL 24 HOUR)"
PLAY_COLUMNS = (
    "listener_id, timestamp_id, track_name, popularity, track_id, album_id, artist_id"
)
STORED_PLAY_COLUMNS = PLAY_COLUMNS.replace(
    "popularity", "popularity::SMALLINT AS popularity"
)

PLAY_HAS_NULLS = """(timestamp_id IS NULL OR track_name IS NULL OR popularity IS NULL
    OR track_id IS NULL OR album_id IS NULL OR artist_id IS NULL)"""
ALBUM_HAS_NULLS = (
    "(album_id IS NULL OR title IS NULL OR release_date IS NULL OR track_count IS NULL)"
)
ARTIST_HAS_NULLS = "(artist_id IS NULL OR artist_name IS NULL OR artist_url IS NULL)"
PLAY_EXCEEDS_LIMITS = """(greatest(length(track_id), length(album_id), length(artist_id)) > 22
    OR popularity NOT BETWEEN -32768 AND 32767)"""
ALBUM_EXCEEDS_LIMITS = (
    "(length(album_id) > 22 OR track_count NOT BETWEEN -32768 AND 32767)"
)

DISTINCT_PAGES_CTES = (
    "fetches AS (SELECT DISTINCT ON (listener_id, fetched_at) * FROM play_pages)"
)

# Needs the pages as "fetches".
FLAT_ITEMS_CTES = f"""
items AS (
    SELECT listener_id, fetched_at, generate_subscripts(items, 1)::INT - 1 AS pos, unnest(items) AS item FROM fetches
),
flat AS (
    SELECT listener_id, fetched_at, pos, {wall_time_sql(instant_sql('item.played_at'))} AS timestamp_id,
        item.track.name AS track_name, item.track.popularity AS popularity, item.track.id AS track_id,
        item.track.album.id AS album_id, item.track.album.name AS title,
        {release_date_sql('item.track.album.release_date')} AS release_date,
        item.track.album.total_tracks AS track_count, item.track.artists[1].id AS artist_id,
        item.track.album.artists[1].name AS artist_name, item.track.artists[1].external_urls['web'] AS artist_url
    FROM items
)"""

WITH_FLAT_ITEMS = f"WITH {DISTINCT_PAGES_CTES}, {FLAT_ITEMS_CTES}"

WITH_FLAT_RESPONSE_ITEMS = f"""
WITH answers AS (SELECT DISTINCT listener_id, fetched_at, IF(json_valid(body), body, NULL) AS body FROM raw_responses),
fetches AS (
    SELECT listener_id, fetched_at, [
        struct_pack(played_at := {json_string_sql('$.played_at')}, track := struct_pack(
            id := {json_string_sql('$.track.id')}, name := {json_string_sql('$.track.name')},
            popularity := {_json_integer_sql('$.track.popularity')},
            artists := [struct_pack(
                id := {json_string_sql('$.track.artists[0].id')},
                external_urls := map(['web'], [{json_string_sql('$.track.artists[0].external_urls.web')}]))],
            album := struct_pack(
                id := {json_string_sql('$.track.album.id')}, name := {json_string_sql('$.track.album.name')},
                release_date := {json_string_sql('$.track.album.release_date')},
                total_tracks := {_json_integer_sql('$.track.album.total_tracks')},
                artists := [struct_pack(name := {json_string_sql('$.track.album.artists[0].name')})])))
        FOR i IN json_extract(body, '$.items[*]')] AS items
    FROM answers WHERE json_type(body, '$.items') = 'ARRAY'
), {FLAT_ITEMS_CTES}"""

FLAT_PAGE_ITEMS_SQL = f"{WITH_FLAT_ITEMS} SELECT * FROM flat"

FLAT_RESPONSE_ITEMS_SQL = f"{WITH_FLAT_RESPONSE_ITEMS} SELECT * FROM flat"

RECENT_ITEMS_SQL = f"{WITH_FLAT_ITEMS} SELECT * FROM flat WHERE timestamp_id IS NULL OR timestamp_id >= {CUTOFF_EXPR}"

WINDOW_COUNTS_SQL = f"""{WITH_FLAT_ITEMS}
SELECT listener_id, count(*) AS rows_read, count(*) FILTER (timestamp_id < {CUTOFF_EXPR}) AS rows_removed,
    rows_read - rows_removed AS rows_kept
FROM flat GROUP BY listener_id"""

RECENT_ALBUMS_SQL = f"""{WITH_FLAT_ITEMS}
SELECT DISTINCT ON (album_id) album_id, title, release_date, track_count
FROM flat WHERE timestamp_id >= {CUTOFF_EXPR} ORDER BY fetched_at, timestamp_id DESC, listener_id, pos"""

RECENT_ARTISTS_SQL = f"""{WITH_FLAT_ITEMS}
SELECT DISTINCT ON (artist_id) artist_id, artist_name AS name, artist_url AS url
FROM flat WHERE timestamp_id >= {CUTOFF_EXPR} ORDER BY fetched_at, timestamp_id DESC, listener_id, pos"""

PLAYED_ALBUMS_SQL = (
    "SELECT * FROM stored_albums WHERE album_id IN (SELECT album_id FROM stored_plays)"
)

UNSTORED_STAGED_PLAYS_SQL = "SELECT * FROM staged_plays ANTI JOIN stored_plays USING (listener_id, timestamp_id)"

MERGED_ARTISTS_SQL = """
SELECT *, false AS is_new FROM stored_artists
UNION ALL (
    SELECT DISTINCT ON (artist_id) artist_id, name, url, true
    FROM staged_artists ANTI JOIN stored_artists USING (artist_id)
    WHERE length(artist_id) <= 22 AND name IS NOT NULL AND url IS NOT NULL ORDER BY row_id
)"""

PLAY_CHECK_REPORT_SQL = f"""
WITH results AS (
    SELECT listener_id, fetched_at, unnest(['unique', 'not_null', 'fresh', 'below_cap']) AS check_name,
        count(*) AS rows_checked,
        unnest([
            count(*) - count(DISTINCT [timestamp_id]), count(*) FILTER ({PLAY_HAS_NULLS}),
            count(*) FILTER (timestamp_id < {CUTOFF_EXPR}), (count(*) >= 50)::BIGINT
        ]) AS violations
    FROM staged_plays GROUP BY listener_id, fetched_at
)
SELECT *, CASE WHEN violations = 0 THEN 'pass' WHEN check_name = 'below_cap' THEN 'warn' ELSE 'fail' END AS status
FROM results"""

STORED_KEY_REPORT_SQL = f"""
{key_and_null_checks_sql('stored_plays', 'listener_id, timestamp_id', 'listener_id', 'timestamp_id')}
UNION ALL {key_and_null_checks_sql('stored_albums', 'album_id', 'album_id')}
UNION ALL {key_and_null_checks_sql('stored_artists', 'artist_id', 'artist_id')}"""
