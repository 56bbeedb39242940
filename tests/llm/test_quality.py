"""Test quality signals against reference counts, the label model on simulated votes, and filtering on held-out labels."""

from collections import Counter

import numpy as np
import pytest

from playledger.llm import queries
from playledger.llm.label_model import fit_label_model
from playledger.llm.quality import QualityPolicy, filter_quality, score_quality
from playledger.sources.literals import literal_rows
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

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_counts(doc_id, text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_texts_match_reference_counts(spark):
    half_repeated = f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\n \n \na b c\na b c ",
        "<#> $5 & 3%",
        half_repeated,
        prose(3, 300_000, 60),
    ]
    rows = [*enumerate(texts), (None, "a b c"), (None, "a b c")]
    scores_df = score_quality(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_rows(scores_df, *BASE_COLUMNS) == sort_rows(
        compute_base_counts(*row) for row in rows
    )


def test_query_matches_reference_counts_and_held_out_labels(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    docs = read_sample_table(medium_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(verdicts_df, *BASE_COLUMNS) == sort_rows(
        compute_base_counts(*row) for row in docs
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()

    predictions = dict(
        collect_sorted_rows(verdicts_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    labels = read_sample_table(medium_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, predictions[doc_id])
        for doc_id, label in labels
        if doc_id in predictions
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_label_model_recovers_accuracies_from_simulated_votes(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.7, 0.99])
    accuracy_on_bad = np.array([0.6, 0.9, 0.7, 0.85, 0.4])
    is_good = rng.random((30_000, 1)) < 0.7
    is_correct = rng.random((30_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((30_000, 5)) < 0.8)

    model = fit_label_model(
        literal_rows(spark, [(row,) for row in votes.tolist()], "votes array<int>"), 5
    )

    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_rejection_requires_multiple_negative_votes(spark):
    clean_rows = [(doc_id, prose(doc_id, 100)) for doc_id in range(100)]
    # Synthetic low-quality documents with symbols appended to the words.
    noisy_rows = [
        (doc_id, prose(doc_id, 100).replace(" ", "### ")) for doc_id in range(100, 120)
    ]
    scores_df = score_quality(
        documents(spark, [*clean_rows, *noisy_rows, (200, prose(200, 100).upper())])
    )

    ((votes,),) = collect_sorted_rows(
        scores_df.filter("doc_id = 200").select(QualityPolicy().votes())
    )
    assert votes.count(-1) == 1
    assert collect_sorted_rows(scores_df.filter("NOT kept"), "doc_id") == [
        (doc_id,) for doc_id, _ in noisy_rows
    ]


def test_filter_preserves_clean_rows_and_input_columns(spark):
    clean_rows = [
        *((doc_id, prose(doc_id, 50 + doc_id)) for doc_id in range(60)),
        *[(None, prose(0, 80))] * 2,
    ]
    docs_df = with_conflicting_columns(documents(spark, [*clean_rows, (99, None)]))

    assert collect_sorted_rows(filter_quality(docs_df)) == collect_sorted_rows(
        docs_df.filter("text IS NOT NULL")
    )
    assert filter_quality(docs_df.limit(0)).columns == docs_df.columns
    assert score_quality(docs_df.limit(0)).isEmpty()
