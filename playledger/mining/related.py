"""Artist similarity based on shared fans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr

from playledger.analytics.charts import listener_favourites
from playledger.operators.lookup import join_dimension
from playledger.operators.ranking import top_per_key
from playledger.schemas import ARTIST_KEY
from playledger.workspace import materialize


def find_related_artists(
    plays: DataFrame,
    fan_share_denominator: int = 50,
    min_shared_fans: int = 2,
    limit: int = 10,
) -> DataFrame:
    """Return each artist's top related artists, ranked by the Jaccard similarity of their fan sets.

    A listener is a fan of an artist who accounts for at least ``1 / fan_share_denominator`` of their plays. Each
    listener is therefore a fan of at most ``fan_share_denominator`` artists, which bounds the number of pairs per
    listener regardless of play count.
    """
    favourites = listener_favourites(plays, fan_share_denominator).filter(
        col("plays") * fan_share_denominator >= col("total_plays")
    )
    fans = materialize(favourites.select("listener_id", "artist_id"), "fans")
    fan_counts = (
        fans.groupBy("artist_id")
        .agg(count("*").alias("fans"))
        .filter(col("fans") >= min_shared_fans)
    )
    pairs = (
        join_dimension(fans, fan_counts, ARTIST_KEY, "inner")
        .groupBy("listener_id")
        .agg(expr("sort_array(collect_list(struct(artist_id, fans))) AS liked"))
        .selectExpr("liked", "posexplode(liked) AS (place, a)")
        .selectExpr("a", "explode(slice(liked, 1, place)) AS b")
        .selectExpr(
            "a.artist_id AS a", "b.artist_id AS b", "a.fans + b.fans AS both_audiences"
        )
        .groupBy("a", "b", "both_audiences")
        .agg(count("*").alias("shared_fans"))
        .filter(col("shared_fans") >= min_shared_fans)
    )
    related = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (artist_id, related_artist_id)",
        "shared_fans",
        "shared_fans / (both_audiences - shared_fans) AS jaccard",
    )
    top_related = top_per_key(
        related, ARTIST_KEY, [desc("jaccard"), "related_artist_id"], limit
    )
    return top_related.select(
        "artist_id", "rank", "related_artist_id", "shared_fans", "jaccard"
    )
