"""Test that community detection passes do not broadcast data through the driver."""

from playledger.graphs import communities


def test_louvain_passes_avoid_broadcasts_on_large_graph(spark, monkeypatch):
    original_materialize_and_measure = communities.materialize_and_measure
    plans = []

    def materialize_and_measure_spy(df, label, **metrics):
        if label == "communities":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize_and_measure(df, label, **metrics)

    monkeypatch.setattr(
        communities, "materialize_and_measure", materialize_and_measure_spy
    )
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    edges_df = spark.range(20_000).selectExpr(
        "md5(string(id)) AS source", "md5(string(~id)) AS target", "1L AS weight"
    )

    communities_df = communities.louvain(edges_df, max_levels=1)

    assert communities_df.filter("group_size = 2").count() == 40_000
    assert plans and not any("Broadcast" in plan for plan in plans)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold
