"""Exact substring deduplication of a corpus, using prefix-partitioned word-level suffix trees.

A full suffix tree would shuffle each word ``window`` times, so this module builds a sparse tree that is still exact.
Each window selects its minimum-hash phrase as its *anchor* (winnowing; Schleimer et al., 2003). Identical windows
select the same anchor and adjacent windows usually share one, so only about one suffix in twelve becomes a leaf.
Anchors whose phrase occurs only once are dropped as well.

Leaves are partitioned by prefix, and prefixes with too many leaves are extended until every subtree fits in a task
(Mansour et al., 2011). The deep internal nodes of a subtree are the right-maximal repeats. Extending them to the left
while their leaves match gives the maximal repeats. Matching compares the actual words rather than their hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    struct,
    when,
    xxhash64,
)

from playledger.llm.arrays import (
    Words,
    hash_tuples,
    build_list_array,
    factorize_tuples,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from playledger.llm.batches import map_text_batches, build_struct_array
from playledger.llm.frames import (
    DOCUMENT_KEY,
    join_on_document_key,
    document_key,
    settle,
    materialize_with_metrics,
    words,
)
from playledger.llm.suffix_tree import END, Subtree
from playledger.operators.lookup import join_dimension

_LEAF_KEY = ["phrase", "context"]
_ANCHORS_SCHEMA = "array<struct<phrase long, place int, lead int, windows int>>"
_DEDUP_RESULT_SCHEMA = "n_words long, n_removed long, spans array<struct<start int, length int>>, kept_text string"


def dedup_substrings(
    docs: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
    tree_leaves: int = 20_000,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once, within or across documents.

    All occurrences are removed, including the first, and duplicates are detected on the original input. Returns one
    row per row of ``docs`` with its id, ``n_words``, ``n_removed``, the removed ``spans`` (``start`` and ``length`` in
    words) and ``kept_text``, the remaining words joined by single spaces. Words must match exactly. Ids do not affect
    matching, so they may be null or non-unique, and a duplicate row counts as a second occurrence of its text. Each
    task builds trees of about ``tree_leaves`` leaves at a time.
    """
    if window < 1 or tree_leaves < 1:
        raise ValueError("window and tree_leaves must be at least 1")
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    occurrences = settle(
        _find_anchor_occurrences(texts, window, tree_leaves), "suffix-occurrences"
    )
    leaves = occurrences.groupBy(*_LEAF_KEY, "before", "suffix", "splittable").agg(
        count("*").alias("copies")
    )
    leaves = _with_prefixes(settle(leaves, "suffix-leaves"), window, tree_leaves)

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeated_windows(batch, window)
            for batch in _rebatch_by_prefix(batches, tree_leaves)
        )

    sorted_leaves = leaves.repartition("prefix").sortWithinPartitions("prefix")
    repeats = settle(
        sorted_leaves.mapInArrow(
            find_repeats, "phrase long, context long, leads array<int>"
        ),
        "repeats",
    )
    matches = join_dimension(
        occurrences.select(*DOCUMENT_KEY, *_LEAF_KEY, "place"),
        repeats,
        _LEAF_KEY,
        "inner",
    )
    starts = flatten(collect_set(expr("transform(leads, lead -> place - lead)"))).alias(
        "starts"
    )
    texts_with_starts = join_on_document_key(
        texts,
        settle(matches.groupBy(*DOCUMENT_KEY).agg(starts), "repeated-windows"),
        "id",
        "text",
    )

    cleaned = map_text_batches(
        docs.sparkSession,
        partial(_remove_windows, window),
        _DEDUP_RESULT_SCHEMA,
        "document.text",
        beside=["starts"],
    )
    result = texts_with_starts.select("document.id", cleaned.alias("cleaned")).select(
        "id", "cleaned.*"
    )
    return result.withColumnRenamed("id", id_column)


def _choose_phrase_length(window: int) -> int:
    """Return the anchor phrase length in words.

    Longer phrases are less likely to repeat by chance, while shorter ones let more windows share an anchor.
    """
    return max(1, window // 3)


def _find_anchor_occurrences(
    texts: DataFrame, window: int, tree_leaves: int
) -> DataFrame:
    """Return one row per anchor whose ``phrase`` occurs more than once.

    ``place`` is the anchor's position, which splits the words of its windows into ``before`` and ``suffix``.
    Identical windows share the first ``splittable`` words of their suffixes, so that is the maximum prefix length.
    If a phrase is too frequent for one tree, each of its windows is anchored at its own start, which lifts the limit.
    """
    anchors_expr = map_text_batches(
        texts.sparkSession, partial(_select_anchors, window), _ANCHORS_SCHEMA, "text"
    )
    keyed_texts = texts.select(*document_key("id", "text"), "text")
    anchors = settle(keyed_texts.select(*DOCUMENT_KEY, inline(anchors_expr)), "anchors")
    repeated_phrases = anchors.groupBy("phrase").count().filter("count > 1")
    repeated_phrases = settle(
        repeated_phrases.select(
            "phrase", (col("count") > tree_leaves).alias("crowded")
        ),
        "recurring-phrases",
    )
    anchors_agg = collect_set(
        struct("phrase", "place", "lead", "windows", "crowded")
    ).alias("anchors")
    candidate_anchors = (
        join_dimension(anchors, repeated_phrases, ["phrase"], "inner")
        .groupBy(*DOCUMENT_KEY)
        .agg(anchors_agg)
    )

    starts_expr = (
        "if(crowded, sequence(place - lead, place - lead + windows - 1), array(place))"
    )
    return (
        join_on_document_key(
            texts, settle(candidate_anchors, "wanted-anchors"), "id", "text", "inner"
        )
        .select(*DOCUMENT_KEY, words(col("document.text")).alias("words"), "anchors")
        .selectExpr(*DOCUMENT_KEY, "words", "inline(anchors)")
        .withColumn("place", explode(expr(starts_expr)))
        .withColumns(
            {
                "lead": expr("if(crowded, 0, lead)"),
                "windows": expr("if(crowded, 1, windows)"),
            }
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "phrase",
            "place",
            "array_join(slice(words, place - lead + 1, lead), ' ') AS before",
            f"array_join(slice(words, place + 1, windows - lead + {window - 1}), ' ') AS suffix",
            f"if(crowded, {window}, {_choose_phrase_length(window)}) AS splittable",
        )
        .withColumn("context", xxhash64("before", "suffix"))
    )


def _select_anchors(window: int, texts: pa.Array) -> pa.ListArray:
    """Select the anchors of each text by winnowing.

    Each anchor has its position (``place``), the number of ``windows`` that select it, and its offset from the start
    of the first such window (``lead``).
    """
    batch = Words.of(split_words(texts))
    phrase_length = _choose_phrase_length(window)
    hashes = np.concatenate([batch.hashes(), np.zeros(window, np.uint64)])
    phrase_hashes = hash_tuples(
        *(
            hashes[step : len(hashes) - phrase_length + step + 1]
            for step in range(phrase_length)
        )
    )

    # Pack the position into the low 32 bits, so the minimum of a range identifies its leftmost minimum-hash phrase.
    rolling_min = phrase_hashes << np.uint64(32) | np.arange(
        len(phrase_hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, window - phrase_length + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    starts = batch.window_starts(window)
    window_anchors = rolling_min[starts].astype(np.uint32).astype(np.int64)

    first_windows = np.flatnonzero(np.diff(window_anchors, prepend=-1))
    positions = window_anchors[first_windows]
    text_indices = batch.owners[starts[first_windows]]
    anchors = build_struct_array(
        phrase=phrase_hashes[positions].view(np.int64),
        place=(positions - batch.offsets[text_indices]).astype(np.int32),
        lead=(positions - starts[first_windows]).astype(np.int32),
        windows=np.diff(first_windows, append=len(window_anchors)).astype(np.int32),
    )
    return build_list_array(anchors, np.bincount(text_indices, minlength=len(texts)))


def _with_prefixes(leaves: DataFrame, window: int, tree_leaves: int) -> DataFrame:
    """Add a ``prefix`` hash to partition ``leaves`` by, doubling the length of prefixes that have too many leaves."""

    def hash_prefix(length: int) -> Column:
        return expr(
            f"xxhash64(substring_index(suffix, ' ', least({length}, splittable)))"
        )

    length, leaves = 1, leaves.withColumn("prefix", hash_prefix(1))
    while length < window:
        hot_prefixes = (
            leaves.groupBy("prefix").count().filter(col("count") > tree_leaves)
        )
        hot_prefixes, metrics = materialize_with_metrics(
            hot_prefixes, "crowded-prefixes"
        )
        if not metrics["count"]:
            break
        length *= 2
        extended_prefix = when(col("count").isNull(), col("prefix")).otherwise(
            hash_prefix(length)
        )
        leaves = (
            join_dimension(leaves, hot_prefixes, ["prefix"])
            .withColumn("prefix", extended_prefix)
            .drop("count")
        )
    return leaves


def _rebatch_by_prefix(
    batches: Iterator[pa.RecordBatch], tree_leaves: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch prefix-sorted leaves so that small subtrees share a batch and no subtree is split across batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= tree_leaves:
            leaves = pa.concat_batches(buffer)
            prefixes = leaves["prefix"].to_numpy()
            last_prefix_start = int(np.searchsorted(prefixes, prefixes[-1]))
            buffer = [leaves[last_prefix_start:]]
            if last_prefix_start:
                yield leaves[:last_prefix_start]
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _find_repeated_windows(leaves: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the leaves with repeated windows, where ``leads`` lists how far before the anchor each window starts.

    A window is repeated if its leaf and another leaf with the same preceding words share an internal node at least
    as deep as the rest of the window. A leaf with multiple copies counts as such a node on its own.
    """
    suffixes = _build_word_matrix(leaves["suffix"], window)
    left_context = _build_word_matrix(leaves["before"], window, backwards=True)
    tree = Subtree.of(suffixes)
    copies = leaves["copies"].to_numpy()

    is_repeated = np.zeros(
        (len(leaves), window - _choose_phrase_length(window) + 1), bool
    )
    active_leaves = np.arange(len(leaves))
    context_ids = np.zeros(len(leaves), np.int64)
    for lead in range(is_repeated.shape[1]):
        window_ids = factorize_tuples(
            tree.nodes_at(window - lead)[active_leaves], context_ids
        )
        is_full_window = suffixes[active_leaves, window - lead - 1] != END
        is_repeated[active_leaves, lead] = is_full_window & (
            np.bincount(window_ids, copies[active_leaves])[window_ids] > 1
        )
        can_extend = left_context[active_leaves, lead] != END
        active_leaves = active_leaves[can_extend]
        context_ids = factorize_tuples(
            context_ids[can_extend], left_context[active_leaves, lead]
        )

    leads = build_list_array(
        np.nonzero(is_repeated)[1].astype(np.int32), is_repeated.sum(axis=1)
    )
    return (
        leaves.select(_LEAF_KEY)
        .append_column("leads", leads)
        .filter(is_repeated.any(axis=1))
    )


def _build_word_matrix(
    texts: pa.Array, width: int, backwards: bool = False
) -> np.ndarray:
    batch = Words.of(split_words(texts))
    columns = np.arange(len(batch.codes)) - batch.offsets[batch.owners]
    matrix = np.full((len(texts), width), END, np.int32)
    matrix[
        batch.owners, batch.counts[batch.owners] - 1 - columns if backwards else columns
    ] = batch.codes
    return matrix


def _remove_windows(
    window: int, texts: pa.Array, starts: pa.ListArray
) -> pa.StructArray:
    """Remove the windows beginning at ``starts`` from each text."""
    word_lists = split_words(texts)
    word_counts = (
        pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    )
    offsets = lengths_to_offsets(word_counts)
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(starts).fill_null(0).to_numpy()
    )
    flat_starts = np.sort(offsets[text_indices] + starts.flatten().to_numpy())

    is_span_start = (np.diff(flat_starts, prepend=0) > window) | (
        np.diff(text_indices, prepend=-1) > 0
    )
    span_starts = flat_starts[is_span_start]
    span_ends = flat_starts[np.roll(is_span_start, -1)] + window
    text_indices = text_indices[is_span_start]
    spans = build_struct_array(
        start=(span_starts - offsets[text_indices]).astype(np.int32),
        length=(span_ends - span_starts).astype(np.int32),
    )
    removed_counts = np.bincount(
        text_indices, span_ends - span_starts, len(texts)
    ).astype(np.int64)
    keep_mask = np.ones(offsets[-1], bool)
    keep_mask[concat_ranges(span_starts, span_ends - span_starts)] = False
    return build_struct_array(
        n_words=word_counts,
        n_removed=removed_counts,
        spans=build_list_array(spans, np.bincount(text_indices, minlength=len(texts))),
        kept_text=pc.binary_join(
            build_list_array(
                word_lists.flatten().filter(keep_mask), word_counts - removed_counts
            ),
            " ",
        ),
    )
