"""Tests for the set-similarity join against a brute-force comparison of each line with all earlier lines."""

import random
import re
from fractions import Fraction
from functools import reduce
from operator import xor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playledger.llm import line_dedup, queries
from playledger.llm.line_dedup import dedup_lines
from playledger.operators.sizing import estimate_size_bytes
from playledger.session import session_settings
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    read_sample_table,
    split,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "n_lines", "n_removed_lines", "text"]


def brute_force_line_dedup(rows, min_jaccard=Fraction(4, 5)):
    def is_similar(words_a, words_b):
        overlap = len(words_a & words_b)
        return (
            overlap * min_jaccard.denominator
            >= (len(words_a) + len(words_b) - overlap) * min_jaccard.numerator
        )

    seen_sets, result = [], []
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        kept_lines = []
        n_seen_before = len(seen_sets)
        for line in lines:
            words = set(split(line))
            if not words or not any(
                is_similar(words, seen_words) for seen_words in seen_sets
            ):
                kept_lines.append(line)
            seen_sets += [words] if words else []
        result.append(
            (
                doc_id,
                len(seen_sets) - n_seen_before,
                len(lines) - len(kept_lines),
                text and "\n".join(kept_lines),
            )
        )
    return result


def test_query_matches_brute_force(spark, tiny_dir):
    expected = brute_force_line_dedup(
        read_sample_table(tiny_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(queries.deduplicated_lines(spark, tiny_dir)) == expected


@pytest.mark.parametrize("least", [Fraction(4, 5), Fraction(3, 5)])
@pytest.mark.usefixtures("without_broadcasts")
def test_matches_brute_force_near_threshold(spark, least):
    rng = random.Random(0)
    lines = [prose(seed, rng.randint(1, 25), 18) for seed in range(500)]
    lines += [
        replace_random_words(prose(seed % 5, 40 + seed % 7), seed, rng.randint(0, 9))
        for seed in range(300)
    ]
    rng.shuffle(lines)
    rows = list(
        enumerate(
            [
                *("\n".join(lines[start : start + 8]) for start in range(0, 800, 8)),
                *EDGE_CASE_TEXTS,
            ]
        )
    )

    assert collect_sorted_rows(
        dedup_lines(documents(spark, rows), least), *RESULT_COLUMNS
    ) == brute_force_line_dedup(rows, least)


def test_lines_at_length_filter_boundary_match_across_size_bands(spark):
    def make_line(prefix, size):
        return " ".join(f"{prefix}-{i}" for i in range(size))

    texts = []
    for size in range(1, 130):
        for case_id, sizes in enumerate(
            [(size, size * 5 // 4), (size * 5 // 4, size), (size, size * 5 // 4 + 1)]
        ):
            texts.append(
                "\n".join(make_line(f"{size}-{case_id}", n_words) for n_words in sizes)
            )
    rows = list(enumerate(texts))

    assert collect_sorted_rows(
        dedup_lines(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_line_dedup(rows)


@pytest.mark.usefixtures("without_broadcasts")
def test_line_removed_in_hot_bucket_still_matches_shorter_and_longer_lines(spark):
    shared_words = [f"shared{i}" for i in range(60)]
    hot_bucket = [
        [*shared_words, *(f"own{line_id}-{i}" for i in range(4))]
        for line_id in range(400)
    ]
    shorter = hot_bucket[7][12:]
    longer = [*hot_bucket[8], *(f"more{i}" for i in range(16))]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate([*hot_bucket, shorter, longer])
    ]

    assert collect_sorted_rows(
        dedup_lines(documents(spark, rows)).filter("n_removed_lines = 0"), "doc_id"
    ) == [(0,)]


def test_hot_bucket_avoids_all_pairs_comparison_and_python_udfs(spark, monkeypatch):
    original_later_matches = line_dedup._later_matches
    pair_counts = []
    plans = []

    def spy_later_matches(candidates_df, *args, **kwargs):
        pair_counts.append(candidates_df.count())
        plans.append(candidates_df._jdf.queryExecution().executedPlan().toString())
        return original_later_matches(candidates_df, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "_later_matches", spy_later_matches)
    deduped_df = dedup_lines(
        documents(
            spark,
            [
                (seed, replace_random_words(prose(0, 60), seed, 2))
                for seed in range(2000)
            ],
        )
    )

    assert collect_sorted_rows(deduped_df.filter("n_removed_lines = 0"), "doc_id") == [
        (0,)
    ]
    assert sum(pair_counts) < 2000 * 1999 / 2 / 10
    assert not any("Python" in plan for plan in plans)


def test_handles_edge_case_rows(spark):
    long_text = prose(0, 100_000, 10**6)
    rows = [
        (None, "a b\nnew"),
        (1, "b a\n\nc"),
        (1, "b a\n\nc"),
        (2, None),
        (3, long_text),
        (4, replace_random_words(long_text, 0, 50)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))

    deduped_df = dedup_lines(docs_df)

    assert deduped_df.columns == [*docs_df.columns, "n_removed_lines"]
    expected = [
        (None, 2, 1, "new"),
        *[(1, 2, 0, "b a\n\nc")] * 2,
        (2, 0, 0, None),
        (3, 1, 0, long_text),
        (4, 1, 1, ""),
    ]
    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == expected
    assert dedup_lines(docs_df.limit(0)).isEmpty()


@pytest.mark.usefixtures("without_broadcasts")
def test_rebuilds_documents_without_sorting(spark):
    rows = [(1, "é\tb\vc\nd"), (2, "c\fb\ré\ne")]

    deduped_df = dedup_lines(documents(spark, rows))

    assert "Sort" not in deduped_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == brute_force_line_dedup(
        rows
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_applies_bloom_filter_before_verification_shuffle(spark, monkeypatch, tmp_path):
    original_settle, plans = line_dedup.settle, {}

    def spy_settle(df, label):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return original_settle(df, label)

    monkeypatch.setattr(line_dedup, "settle", spy_settle)
    rows = list(
        enumerate(
            [
                *(prose(seed, 40) for seed in range(20)),
                replace_random_words(prose(0, 40), 0, 1),
            ]
        )
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents"))

    deduped_df = dedup_lines(spark.read.parquet(str(tmp_path / "documents")))

    assert "might_contain" in plans["line-sets"]
    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == brute_force_line_dedup(
        rows
    )


@pytest.mark.parametrize(
    ("size", "members"), [("20", 300), ("shiftleft(5, int(id % 10))", 0)]
)
def test_shared_word_forms_hot_bucket_only_for_similar_line_sizes(spark, size, members):
    lines_df = spark.range(300).selectExpr(
        f"{size} AS size", "array(-1, int(id)) AS prefix"
    )

    assert line_dedup._find_hot_buckets(lines_df)[0].count() == members


def test_removes_only_near_duplicate_lines_from_long_document(spark):
    lines = [replace_random_words(prose(i % 150, 30), i, i % 7) for i in range(400)]
    rows = [(1, "\n".join([*lines[:63], "", *lines[63:]]))]

    assert collect_sorted_rows(
        dedup_lines(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_line_dedup(rows)


def test_cached_word_sets_use_about_four_bytes_per_word(spark, monkeypatch):
    original_distinct_lines = line_dedup._distinct_lines
    sizes_bytes = []

    def spy_distinct_lines(word_sets_df, min_jaccard):
        word_sets_df.count()
        sizes_bytes.append(estimate_size_bytes(word_sets_df.select("*")))
        return original_distinct_lines(word_sets_df, min_jaccard)

    monkeypatch.setattr(line_dedup, "_distinct_lines", spy_distinct_lines)
    rows = [
        (doc_id, " ".join(f"{doc_id}-{i}" for i in range(500))) for doc_id in range(40)
    ]

    assert (
        dedup_lines(documents(spark, rows)).filter("n_removed_lines = 0").count() == 40
    )
    assert sizes_bytes[0] / (40 * 500) == pytest.approx(4, abs=0.5)


def test_join_shuffles_at_most_six_columns(spark, monkeypatch):
    original_salted_join = line_dedup.salted_join
    column_counts = []

    def spy_salted_join(index_df, probe_df, *args):
        column_counts.extend([len(index_df.columns), len(probe_df.columns)])
        return original_salted_join(index_df, probe_df, *args)

    monkeypatch.setattr(line_dedup, "salted_join", spy_salted_join)
    rows = [(1, prose(0, 40)), (2, replace_random_words(prose(0, 40), 0, 1))]

    assert collect_sorted_rows(
        dedup_lines(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_line_dedup(rows)
    assert max(column_counts) <= 6


def test_words_with_colliding_hashes_remain_distinct(spark):
    vocab_df = spark.range(400_000).selectExpr("concat('word', id) AS word")
    by_hash_df = vocab_df.groupBy(expr(f"xxhash64(word) & {2**32 - 1}")).agg(
        F.min("word"), F.max("word")
    )
    _, word_a, word_b = (
        by_hash_df.toDF("tag", "one", "other")
        .filter("one != other")
        .orderBy("tag")
        .first()
    )
    at_threshold = [f"{word_a} {word_b} a b", f"{word_a} {word_b} a b c"]
    below_threshold = [word_a, word_b, f"{word_a} d e f", f"{word_b} d e f"]
    rows = list(enumerate([*at_threshold, *below_threshold]))

    assert collect_sorted_rows(
        dedup_lines(documents(spark, rows)).filter("n_removed_lines > 0"), "doc_id"
    ) == [(1,)]


def test_word_with_median_code_is_not_dropped(spark):
    vocab_df = spark.range(500_000).selectExpr("concat('word', id) AS word")
    slot_boundary_words = sorted(
        row.word
        for row in vocab_df.filter(f"xxhash64(word) & {2**15 - 1} = 0").collect()
    )
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices(slot_boundary_words, k=rng.randint(1, 9))))
        for doc_id in range(300)
    ]

    assert collect_sorted_rows(
        dedup_lines(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_line_dedup(rows)


def test_xor_includes_all_elements_for_any_array_length(spark):
    arrays_df = spark.range(200).selectExpr(
        "slice(transform(sequence(1, 200), n -> xxhash64(n)), 1, int(id)) AS hashes"
    )

    rows = arrays_df.withColumn("total", line_dedup._xor_over("hashes")).collect()

    assert [row.total for row in rows] == [reduce(xor, row.hashes, 0) for row in rows]


def test_frequency_lookup_uses_codegen_and_prunes_lookup_column(spark):
    texts_df = documents(spark, [(1, prose(0, 40))]).selectExpr(
        "doc_id AS id", "0L AS text_hash", "text"
    )
    word_sets_df = line_dedup.settle(line_dedup._build_word_sets(texts_df), "word-sets")

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = (
            line_dedup._distinct_lines(word_sets_df, Fraction(4, 5))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    codegen_projections = re.findall(r"\*\(\d+\) Project (.*)", plan)
    assert any(
        "shiftrightunsigned(words#" in projection for projection in codegen_projections
    )
    assert plan.count(" AS flips#") == 1
    assert not re.search(r", flips#\d+[,\]]", plan)


def test_encodes_all_words_for_any_array_length(spark):
    word_sets_df = spark.range(300).selectExpr(
        "slice(transform(sequence(1, 300), n -> hash(n)), 1, int(id)) AS words"
    )
    xor_masks = spark.range(1).selectExpr(f"sequence(int(id), {2**17 - 1})").scalar()

    rows = line_dedup._with_codes(
        word_sets_df.withColumn("tags", col("words")), xor_masks
    ).collect()

    assert [row.codes for row in rows] == [
        [word_hash ^ (word_hash % 2**32 >> 15) for word_hash in row.tags]
        for row in rows
    ]


def test_preserves_blank_lines_regardless_of_removed_lines(spark):
    texts = [
        "a b\nc",
        "\nd\n \t\ne\n",
        "b a\n\r\nf\n\nc",
        "c\n\v\f\nd",
        "e\nf",
        "\n\n",
        "",
        None,
    ]
    rows = list(enumerate(texts))

    assert collect_sorted_rows(
        dedup_lines(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_line_dedup(rows)
