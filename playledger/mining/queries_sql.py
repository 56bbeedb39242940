"""Brute-force DuckDB reference queries that the tests compare the co-occurrence reports against."""

RELATED_ARTISTS_SQL = """
WITH fans AS (
    SELECT listener_id, artist_id FROM stored_plays WHERE artist_id IS NOT NULL GROUP BY 1, 2
    QUALIFY 50 * count(*) >= sum(count(*)) OVER (PARTITION BY listener_id)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY artist_id) AS fans FROM fans),
pairs AS (
    SELECT a.artist_id, b.artist_id AS related_artist_id, count(*) AS shared_fans,
        count(*) / (any_value(a.fans + b.fans) - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.listener_id = b.listener_id AND a.artist_id != b.artist_id
    GROUP BY 1, 2 HAVING shared_fans >= 2
)
SELECT artist_id, (row_number() OVER (PARTITION BY artist_id ORDER BY jaccard DESC, related_artist_id))::INT AS rank,
    related_artist_id, shared_fans, jaccard
FROM pairs QUALIFY rank <= 10"""

FREQUENT_ARTIST_SETS_SQL = """
WITH members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY listener_id, timestamp_id::DATE) AS basket, artist_id AS id
    FROM stored_plays WHERE artist_id IS NOT NULL
),
shared AS (SELECT *, max(basket) OVER () AS total, count(*) OVER (PARTITION BY id) / total AS share FROM members),
sets AS (
    SELECT [a.id, b.id] AS artist_ids, a.share * b.share AS expected, a.total
    FROM shared a JOIN shared b ON a.basket = b.basket AND a.id < b.id
    UNION ALL
    SELECT [a.id, b.id, c.id], a.share * b.share * c.share, a.total
    FROM shared a JOIN shared b ON a.basket = b.basket AND a.id < b.id
    JOIN shared c ON b.basket = c.basket AND b.id < c.id
)
SELECT artist_ids, count(*) AS baskets, count(*) / total / expected AS lift
FROM sets GROUP BY artist_ids, expected, total HAVING baskets >= 10 AND baskets * 10000 >= total"""

SIMILAR_LISTENERS_SQL = """
WITH sets AS (
    SELECT listener_id, artist_id, count(*) OVER (PARTITION BY listener_id) AS size
    FROM stored_plays WHERE artist_id IS NOT NULL GROUP BY 1, 2 QUALIFY size >= 10
)
SELECT a.listener_id AS listener_a, b.listener_id AS listener_b, count(*) AS shared_artists,
    count(*) / (any_value(a.size + b.size) - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.artist_id = b.artist_id AND a.listener_id < b.listener_id
GROUP BY 1, 2 HAVING jaccard >= 0.5"""
