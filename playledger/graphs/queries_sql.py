"""What the graph queries return, stated in plain DuckDB SQL over the input tables. The tests compare the two."""

TRANSITIONS_CTES = """
steps AS (
    SELECT listener_id, lag(artist_id) OVER w AS from_artist_id, artist_id AS to_artist_id
    FROM stored_plays WINDOW w AS (PARTITION BY listener_id ORDER BY timestamp_id)
    QUALIFY from_artist_id != to_artist_id AND timestamp_id < lag(timestamp_id) OVER w + INTERVAL 30 MINUTE
),
moves AS MATERIALIZED (
    SELECT from_artist_id, to_artist_id, count(*) AS transitions, count(DISTINCT listener_id) AS listeners,
        count(*) / sum(count(*)) OVER (PARTITION BY from_artist_id) AS probability
    FROM steps GROUP BY 1, 2
)"""

ARTIST_TRANSITIONS_SQL = f"WITH {TRANSITIONS_CTES} SELECT * FROM moves"

_PAGERANK_ITERATION_CTES = ", ".join(f"""
    scores_{step + 1} AS MATERIALIZED (
        SELECT artist_id, 0.15 / n + 0.85 * (coalesce(received, 0) + (
            SELECT coalesce(sum(score), 0) FROM scores_{step} WHERE artist_id NOT IN (SELECT from_artist_id FROM moves)
        ) / n) AS score
        FROM nodes LEFT JOIN (
            SELECT to_artist_id, sum(score * probability) AS received
            FROM moves JOIN scores_{step} ON artist_id = from_artist_id GROUP BY ALL
        ) ON artist_id = to_artist_id
    )""" for step in range(20))

ARTIST_PAGERANK_SQL = f"""
WITH {TRANSITIONS_CTES},
nodes AS MATERIALIZED (
    SELECT artist_id, count(*) OVER () AS n
    FROM (SELECT from_artist_id AS artist_id FROM moves UNION SELECT to_artist_id FROM moves)
),
scores_0 AS (SELECT artist_id, 1 / n AS score FROM nodes), {_PAGERANK_ITERATION_CTES}
SELECT * FROM scores_20"""

COLLABORATION_COMPONENTS_SQL = """
WITH RECURSIVE lineups AS (
    SELECT DISTINCT [a.id FOR a IN item.track.artists IF a.id IS NOT NULL] AS ids
    FROM (SELECT unnest(items) AS item FROM play_pages)
),
links AS (SELECT DISTINCT artist_id, unnest(ids) AS partner FROM (SELECT unnest(ids) AS artist_id, ids FROM lineups)),
reached (artist_id, origin) AS (
    SELECT artist_id, artist_id FROM links GROUP BY artist_id HAVING min(partner) = artist_id
    UNION SELECT partner, origin FROM reached JOIN links USING (artist_id) WHERE partner > origin
),
members AS (SELECT artist_id, min(origin) AS component_id FROM reached GROUP BY artist_id)
SELECT artist_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size, collaborators
FROM members JOIN (SELECT artist_id, count(*) - 1 AS collaborators FROM links GROUP BY artist_id) USING (artist_id)"""
