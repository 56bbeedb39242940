"""Tests for circulant MinHash deduplication against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import near_dedup, queries
from playledger.llm.near_dedup import (
    CirculantMinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_rows,
    prose,
    read_sample_table,
    split,
    with_conflicting_columns,
)


def compute_shingles(text, shingle_size):
    words = split((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_near_dedup(rows, shingle_size=5, min_jaccard=Fraction(4, 5)):
    shingle_sets = {
        doc_id: compute_shingles(text, shingle_size) for doc_id, text in rows
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if (
            overlap
            and overlap * min_jaccard.denominator
            >= (len(shingles_a) + len(shingles_b) - overlap) * min_jaccard.numerator
        ):
            groups.update(
                dict.fromkeys(groups[id_a] | groups[id_b], groups[id_a] | groups[id_b])
            )
    return sort_rows(
        (doc_id, len(shingle_sets[doc_id]), min(ids), doc_id == min(ids))
        for doc_id, ids in groups.items()
    )


def test_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash(bands=200)
    text = prose(0, 500)
    edited_text = replace_random_words(text, 1, 30)
    signature_a, signature_b = map(
        minhash.signature, minhash.shingle_sets(pa.array([text, edited_text]))
    )
    exact_jaccard = len(
        compute_shingles(text, 5) & compute_shingles(edited_text, 5)
    ) / len(compute_shingles(text, 5) | compute_shingles(edited_text, 5))
    assert np.mean(signature_a == signature_b) == pytest.approx(exact_jaccard, abs=0.05)


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_near_dedup(
        read_sample_table(small_dir, "documents", "doc_id", "text"),
        3,
        Fraction(85, 100),
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, small_dir)) == expected


@pytest.mark.usefixtures("without_broadcasts")
def test_matches_brute_force_when_groups_near_threshold_span_many_blocks(spark):
    chain = [prose(1, 200)]
    for step in range(30):
        chain.append(replace_random_words(chain[-1], step, 3))
    variants = [
        replace_random_words(prose(2, 200), seed, 1 + seed % 6)
        for seed in range(100, 160)
    ]
    near_duplicates = [
        replace_random_words(text, seed, 1) for seed, text in enumerate(variants[5::6])
    ]
    words = split(prose(3, 14))
    boundary_texts = [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    texts = [
        *chain,
        *variants,
        *near_duplicates,
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        chain[0].upper(),
    ]
    rows = [(i * 37 % 211, text) for i, text in enumerate(texts)]

    assert collect_sorted_rows(
        near_duplicate_groups(documents(spark, rows), block_documents=4)
    ) == brute_force_near_dedup(rows)


def test_comparison_cost_scales_linearly_with_group_size(spark, monkeypatch):
    near_duplicates = [
        prose(1, 150),
        *(replace_random_words(prose(1, 150), seed, 2) for seed in range(600)),
    ]
    shared_prefix_texts = [
        f"{prose(2, 100)} {prose(seed, 40)}" for seed in range(10, 610)
    ]
    original_compare = near_dedup._compare
    tile_sizes = []

    def spy_compare(tiles_df, *args):
        tile_sizes.extend(
            size
            for (size,) in collect_sorted_rows(
                tiles_df.groupBy("hub", "tile").count(), "count"
            )
        )
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_compare", spy_compare)
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(near_duplicates[::-1] + shared_prefix_texts)),
        block_documents=16,
    )

    assert collect_sorted_rows(groups_df.filter("kept"), "doc_id") == [
        (0,),
        *((doc_id,) for doc_id in range(601, 1201)),
    ]
    assert max(tile_sizes) < 40
    assert sum(tile_sizes) < 25 * 1201


def test_handles_edge_case_rows(spark):
    text, long_text = prose(0, 100), prose(1, 200_000)
    rows = [
        (None, text),
        (None, text),
        (5, text),
        (5, text),
        (6, text),
        (7, None),
        (8, ""),
        (9, "a"),
        (9, "b c"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*rows, (10, long_text), (11, replace_random_words(long_text, 0, 500))],
        )
    )

    deduped_df = drop_near_duplicates(docs_df)

    assert deduped_df.columns == docs_df.columns
    expected = [
        (None, text),
        (None, text),
        (5, text),
        (7, None),
        (8, ""),
        (9, "b c"),
        (10, long_text),
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == expected
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0
