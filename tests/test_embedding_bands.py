"""Test banded aggregation of track embeddings."""

import numpy as np
import pytest

from playledger.models import embeddings
from tests.compare import collect_sorted_rows


@pytest.mark.usefixtures("without_broadcasts")
def test_banding_preserves_embeddings_without_reshuffling_edges_or_sums(
    spark, monkeypatch
):
    plays_df = spark.range(3000).selectExpr(
        "id % 20 AS listener_id",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01') AS timestamp_id",
        "string(if(id % 3 = 0, 0, 10 * (id % 20) + pmod(hash(id), 15))) AS track_id",
    )
    baseline_rows = collect_sorted_rows(
        embeddings.compute_track_embeddings(plays_df, 4, iterations=2)
    )
    original_materialize = embeddings.materialize
    plans = []

    def materialize_spy(df, label):
        if label == "vectors":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, label)

    monkeypatch.setattr(embeddings, "materialize", materialize_spy)
    monkeypatch.setattr(embeddings, "_SUMS_PER_BAND", 300)
    banded_rows = collect_sorted_rows(
        embeddings.compute_track_embeddings(plays_df, 4, iterations=2)
    )

    assert [row[:2] for row in banded_rows] == [row[:2] for row in baseline_rows]
    np.testing.assert_allclose(
        [row[2] for row in banded_rows], [row[2] for row in baseline_rows], atol=1e-6
    )
    assert [
        (plan.count("Coalesce 1"), plan.count("ENSURE_REQUIREMENTS")) for plan in plans
    ] == [(3, 0)] * 2
