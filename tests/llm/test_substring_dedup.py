"""Test suffix-tree substring deduplication against brute-force n-gram counting."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from playledger.llm import queries, substring_dedup
from playledger.llm.substring_dedup import dedup_substrings
from playledger.llm.suffix_tree import END, Subtree
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    read_sample_table,
    split,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "n_words", "n_removed", "kept_text"]


def brute_force_substring_dedup(rows, window):
    def get_ngrams(words):
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split(text))
    )
    for doc_id, text in rows:
        words = split(text)
        removed_indices = {
            start + offset
            for start, ngram in enumerate(get_ngrams(words))
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def test_suffixes_share_nodes_up_to_common_prefix_length():
    tree = Subtree.of(
        np.array([[1, 2, 3], [256, 2, END], [1, 2, 4], [256, 2, END], [1, 2, 3]])
    )
    groups = [
        [np.flatnonzero(nodes == node)[0] for node in nodes]
        for nodes in map(tree.nodes_at, (2, 3))
    ]
    assert groups == [[0, 1, 0, 1, 0], [0, 1, 2, 3, 0]]


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_substring_dedup(
        read_sample_table(small_dir, "documents", "doc_id", "text"), 35
    )
    digests = sort_rows(
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in expected
    )
    assert (
        collect_sorted_rows(queries.deduplicated_passages(spark, small_dir)) == digests
    )


@pytest.mark.parametrize(
    ("window", "vocabulary", "tree_leaves"), [(1, 9000, 50), (8, 3, 40), (13, 2, 300)]
)
def test_limited_vocabulary_texts_match_brute_force(
    spark, window, vocabulary, tree_leaves
):
    rows = [
        (seed, prose(seed, random.Random(seed).randrange(120), vocabulary))
        for seed in range(70)
    ]
    deduped_df = dedup_substrings(
        documents(spark, rows), window, tree_leaves=tree_leaves
    )
    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == sort_rows(
        brute_force_substring_dedup(rows, window)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_prefix_partitions_respect_leaf_limit_when_all_documents_share_a_passage(
    spark, monkeypatch
):
    rows = [
        (seed, f"{prose(seed, 30)} {prose(-1, 40)} {prose(1000 + seed, 30)}")
        for seed in range(2, 202)
    ]
    original_with_prefixes = substring_dedup._with_prefixes
    prefixed_dfs = []

    def with_prefixes_spy(*args):
        prefixed_dfs.append(original_with_prefixes(*args))
        return prefixed_dfs[0]

    monkeypatch.setattr(substring_dedup, "_with_prefixes", with_prefixes_spy)
    deduped_df = dedup_substrings(documents(spark, rows), tree_leaves=30)

    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == sort_rows(
        brute_force_substring_dedup(rows, 35)
    )
    assert max(
        collect_sorted_rows(prefixed_dfs[0].groupBy("prefix").count(), "count")
    ) <= (30,)


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark):
    min_length_passage = prose(1, 35)
    short_passage = prose(2, 34)
    duplicate_text = prose(3, 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"a {min_length_passage}\tb {short_passage} c"),
        (21, f"{short_passage}\n{min_length_passage}"),
        (22, f"{prose(4, 150_000)} {prose(4, 100)}"),
        (23, "so " * 36),
        (24, "to " * 35),
        *[(25, duplicate_text)] * 2,
        (25, prose(5, 60)),
        (None, min_length_passage),
        (None, min_length_passage.upper()),
    ]
    deduped_df = dedup_substrings(with_conflicting_columns(documents(spark, rows)))

    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == sort_rows(
        brute_force_substring_dedup(rows, 35)
    )
    assert deduped_df.filter("doc_id = 22").first().spans == [(0, 100), (150_000, 100)]
    assert dedup_substrings(documents(spark, [])).isEmpty()
