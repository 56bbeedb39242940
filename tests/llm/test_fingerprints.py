"""Tests for fingerprint similarity estimates against exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from playledger.llm.fingerprints import Fingerprinter, as_hex, with_fingerprints
from playledger.sources.literals import literal_rows
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    split,
    with_conflicting_columns,
)


def jaccard(*texts):
    shingles_a, shingles_b = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in map(split, texts)
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


# When densification fills nearly all bins, the variance at similarity 1/2 is twice that of 256 permutations, which
# gives a standard deviation of 0.044.
@pytest.mark.parametrize(
    ("bits", "largest_spread"), [(1, 0.07), (4, 0.045), (16, 0.045)]
)
@pytest.mark.parametrize("words", [8, 60, 1500])
def test_similarity_is_unbiased_with_few_bits_and_sparse_bins(
    spark, bits, largest_spread, words
):
    pairs = [
        (prose(seed, words), f"{prose(seed, words * 3 // 4)} {prose(-seed, 2, 99)}")
        for seed in range(1, 151)
    ]
    pairs_df = literal_rows(
        spark,
        [(*pair, jaccard(*pair)) for pair in pairs],
        "a string, b string, exact double",
    )
    fingerprinter = Fingerprinter(bits=bits)

    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint(col("a")), fingerprinter.fingerprint(col("b"))
    )
    errors = np.array(collect_sorted_rows(pairs_df.select(similarity - col("exact"))))

    assert abs(errors.mean()) < 0.015
    assert errors.std() < largest_spread


def test_fingerprints_match_iff_words_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 300_000),
        prose(0, 150_000),
        " Two\twords\n",
        "one",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )

    result_df = with_fingerprints(docs_df)

    assert result_df.columns == [*docs_df.columns, "fingerprint"]
    rows = [
        (tuple(split(text)), fingerprint)
        for text, fingerprint in collect_sorted_rows(
            result_df.select("text", as_hex(col("fingerprint")))
        )
    ]
    assert len(rows) == len(texts) and {
        len(fingerprint) for _, fingerprint in rows
    } == {256}
    assert (
        len(set(rows))
        == len({words for words, _ in rows})
        == len({fingerprint for _, fingerprint in rows})
    )
    assert with_fingerprints(docs_df.limit(0)).isEmpty()


def test_similarity_ranges_from_0_to_1_and_propagates_nulls(spark):
    rows = [(0, [0] * 16, [-1] * 16), (1, [7] * 16, [7] * 16), (2, None, [7] * 16)]
    pairs_df = literal_rows(spark, rows, "number long, a array<long>, b array<long>")
    similarity = Fingerprinter().likeness(col("a"), col("b"))
    assert collect_sorted_rows(pairs_df.select("number", similarity)) == [
        (0, 0.0),
        (1, 1.0),
        (2, None),
    ]


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, tiny_dir):
    result_df = with_fingerprints(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan and plan.count("split(") == 1
