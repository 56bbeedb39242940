"""Remove near-duplicates of earlier lines with an exact set-similarity join, using only DataFrame operations.

Each line is treated as a set of words. With every line's words sorted from rare to common, two similar lines must share
a word in their prefixes (Xiao et al., 2008). Lines are therefore joined only on their rarest words and within a size
band, and pairs that also pass the length, positional and bitmap filters are verified on their full sets. None of the
filters produces false negatives.

Lines with identical sets are deduplicated before the join. Lines in a hot bucket of near-duplicates are first compared
with only the bucket's earliest line, so the join never pairs up lines that this pass has already removed.

The filters use a 32-bit fingerprint of each word. Words with the same fingerprint still count separately, so a
collision can only add a candidate. Set equality and similarity are decided on 64-bit hashes.

A line's key is its document ``id`` and its ``spot``, which packs a hash of the document text (high bits) and the line
number (low bits).
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    log2,
    ltrim,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, IntegralType, ShortType

from playledger.llm.frames import (
    normalize_whitespace,
    settle,
    materialize_with_metrics,
    words,
)
from playledger.operators.lookup import find_hot_keys, join_dimension, salted_join
from playledger.operators.ranking import top_per_key
from playledger.operators.sizing import get_shuffle_partitions
from playledger.session import session_settings
from playledger.workspace import cached

# Words are counted in slots indexed by this many high bits of their fingerprint, which caps the frequency table at
# 512 KB for any corpus. Slot collisions overestimate word frequency, which adds candidates but never loses matches.
_SLOT_BITS = 17

# A word's code is its fingerprint with the slot replaced by the slot's frequency rank. These low bits are unchanged.
_LOW_BITS = 32 - _SLOT_BITS

# Lines with this many words would saturate one 64-bit bitmap, so they get a second one for their rare words.
_LONG_LINE_THRESHOLD = 56

# Bitmap expressions are unrolled for codegen up to this many words, which few lines exceed.
_MAX_UNROLLED_TERMS = 96
_TERMS_PER_BLOCK = 8

# The equivalent unrolling limits for word code lookups.
_MAX_UNROLLED_CODES = 128
_CODES_PER_BLOCK = 16

# A bucket is hot when this many lines share a prefix word and resemble the earliest of them.
_HOT_BUCKET_THRESHOLD = 100

# Narrower size bands mean fewer comparisons, but more lines replicated to the next band.
_BANDS_PER_DOUBLING = 2

# Index entry roles: in the line's own size band, replicated to another, or already removed and only used to match
# later lines.
_AT_HOME, _VISITING, _GONE = range(3)

# Documents with a null id get a surrogate id from their text hash, starting here so that they sort last.
_FIRST_SURROGATE_ID = 2**63 - 2**32

# Keeps the Bloom filter's false positive rate below 0.1%.
_BLOOM_BITS_PER_TEXT = 16

_DOCUMENT_COLUMNS = ["id", "text_hash"]
_LINE_COLUMNS = ["id", "spot", "size", "bits", "rare_bits"]
_ENTRY_COLUMNS = ["id", "spot", "shape", "bits", "rare_bits"]
_INLINE_WHITESPACE = "\t\v\f\r"

# Size the aggregate's generated hash map to fit all slots. The vectorized (columnar) map is smaller and faster.
_COUNTING_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(_SLOT_BITS),
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}

_SPARK_CONF = {
    # Skip encoding for hash columns, and cache word sets in small batches to avoid large buffers.
    "parquet.enable.dictionary": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.inMemoryColumnarStorage.batchSize": "500",
}


def dedup_lines(
    docs: DataFrame,
    min_jaccard: Fraction = Fraction(4, 5),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines from ``docs`` whose word set has at least ``min_jaccard`` similarity with that of an earlier line.

    Text is split on line feeds, and words are compared by 64-bit hash. Lines are ordered by integer document id, then
    by line number; an earlier line counts as a match even if it is itself removed. Null ids sort last, and different
    texts with the same id are ordered by hash. Duplicate rows are treated as one document and get the same result.

    All rows and blank lines are preserved, and null text stays null. Adds ``n_lines``, the number of non-blank lines
    in the original text, and ``n_removed_lines``.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    text_hash = xxhash64(text_column)
    keyed_docs = docs.select(
        coalesce(
            col(id_column).cast("long"),
            _FIRST_SURROGATE_ID + pmod(text_hash, lit(2**32)),
        ).alias("id"),
        shiftright(text_hash, 32).alias("text_hash"),
        col(text_column).alias("text"),
        struct("*").withField(text_column, lit("")).alias("others"),
    )
    with session_settings(docs.sparkSession, _SPARK_CONF):
        with cached(_build_word_sets(keyed_docs), StorageLevel.DISK_ONLY) as sets:
            lines, metrics = materialize_with_metrics(
                _distinct_lines(sets, min_jaccard), "distinct-lines"
            )
        hot_buckets, max_bucket_count = _find_hot_buckets(lines)
        is_skewed = (
            max_bucket_count * get_shuffle_partitions(docs.sparkSession)
            > metrics["count"]
        )
        hot_keys = (
            find_hot_keys(
                _build_prefix_index(
                    hot_buckets.withColumn("gone", lit(True)), min_jaccard
                ),
                ["key"],
            )
            if is_skewed
            else {}
        )
        bucket_duplicates = _later_matches(
            _pairs_with_earliest(hot_buckets, min_jaccard), keyed_docs, min_jaccard
        )
        # The join's candidates are spread across the corpus. A shuffle hash join on their keys avoids sorting the texts.
        candidates = _prefix_filter_pairs(
            lines, bucket_duplicates, hot_keys, min_jaccard
        )
        join_duplicates = _later_matches(
            candidates, keyed_docs, min_jaccard, fetch_by="shuffle_hash"
        )

    retained = _retained_line_numbers(lines, bucket_duplicates.union(join_duplicates))
    return _rebuild_documents(
        keyed_docs.join(retained.hint("shuffle_hash"), _DOCUMENT_COLUMNS, "left"),
        text_column,
    )


def _build_word_sets(texts: DataFrame) -> DataFrame:
    """Return each non-blank line with a ``digest`` of its word set and the fingerprints of its distinct ``words``."""
    split = F.split(normalize_whitespace(col("text"), _INLINE_WHITESPACE), "\n")
    lines = texts.select(
        *_DOCUMENT_COLUMNS, posexplode(split).alias("number", "content")
    ).filter("trim(content) != ''")
    hashes = "array_except(transform(split(content, ' '), word -> xxhash64(word)), array(xxhash64('')))"
    sets = lines.selectExpr(
        "id", "shiftleft(text_hash, 32) + number AS spot", f"{hashes} AS hashes"
    )
    fingerprinted = _with_low_bits(sets, "hashes", "words", IntegerType())
    return fingerprinted.select(
        "id", "spot", xxhash64(sort_array("hashes")).alias("digest"), "words"
    )


def _with_low_bits(
    rows: DataFrame, array_column: str, name: str, kind: IntegralType
) -> DataFrame:
    """Add ``array_column`` narrowed to element type ``kind``. A wrapping cast supports codegen; a lambda does not."""
    with session_settings(rows.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        return rows.withColumn(name, col(array_column).cast(ArrayType(kind)))


def _build_frequency_encoding(sets: DataFrame) -> tuple[Column, Column]:
    """Return the per-slot XOR masks that map fingerprints to codes, and the median code over all word occurrences.

    Codes increase with the number of lines containing the slot's words. Only the slot ranking runs in a single task.
    """
    # Every task emits a count for every slot, so coalesce to at most one task per core.
    occurrences = sets.coalesce(
        sets.sparkSession.sparkContext.defaultParallelism
    ).selectExpr("explode_outer(words) AS word")
    counts = (
        occurrences.selectExpr(f"word >>> {_LOW_BITS} AS slot").groupBy("slot").count()
    )
    all_slots = sets.sparkSession.range(2**_SLOT_BITS, numPartitions=1).selectExpr(
        "int(id) AS slot"
    )
    ranked = all_slots.join(counts, "slot", "left").selectExpr(
        "slot",
        f"shiftleft(row_number() OVER (ORDER BY count, slot) - {2 ** (_SLOT_BITS - 1) + 1}, {_LOW_BITS}) AS code",
        "2 * sum(count) OVER (ORDER BY count, slot) > sum(count) OVER () AS is_common",
    )
    with session_settings(sets.sparkSession, _COUNTING_CONF):
        ranked, metrics = materialize_with_metrics(
            ranked, "word-ranks", median=F.expr("min(if(is_common, code, NULL))")
        )
    xor_masks = F.expr(
        f"sort_array(collect_list(struct(slot, code ^ shiftleft(slot, {_LOW_BITS}) AS bits))).bits"
    )
    return ranked.agg(xor_masks).scalar(), lit(metrics["median"] or 0)


def _distinct_lines(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the earliest line for each distinct word set, with its ``size``, bitmaps and ``prefix`` codes."""
    xor_masks, median = _build_frequency_encoding(sets)
    # Insert the median as a sentinel that marks where a line's rare words end.
    with_sentinel = sort_array(concat("codes", array(median)))
    encoded = (
        _with_codes(sets.withColumn("size", F.size("words")), xor_masks)
        .select("id", "spot", "digest", "size", with_sentinel.alias("marked"))
        .withColumn("n_rare", array_position("marked", median) - 1)
    )
    halves = F.expr(
        "struct(slice(marked, 1, n_rare) AS rare, slice(marked, n_rare + 2, size - n_rare) AS common)"
    )
    # The generator keeps the slicing in generated code, out of the interpreted functions that read the halves.
    sliced = encoded.select("id", "spot", "digest", "size", inline(array(halves)))
    signatures = sliced.withColumn("rare_bits", _bitmap("rare")).withColumns(
        {
            "prefix": F.slice(
                concat("rare", "common"),
                1,
                col("size") - _ceil_fraction(min_jaccard, "size") + 1,
            ),
            "bits": _bitmap("common").bitwiseXOR(col("rare_bits")),
            "rare_bits": when(col("size") >= _LONG_LINE_THRESHOLD, col("rare_bits")),
        }
    )
    return top_per_key(signatures, ["digest", "bits"], ["id", "spot"], 1).select(
        *_LINE_COLUMNS, "prefix"
    )


def _with_codes(sets: DataFrame, xor_masks: Column) -> DataFrame:
    """Replace the word fingerprints in ``sets`` with frequency-ordered ``codes``.

    Spark interprets lambdas, so lookups for the ``head`` are unrolled for codegen, in blocks that short lines skip.
    The ``tail`` of a very long line falls back to a lambda in a separate projection.
    """
    code_template = (
        f"coalesce({{0}} ^ get(flips, shiftrightunsigned({{0}}, {_LOW_BITS})), 0)"
    )
    blocks = []
    for start in range(0, _MAX_UNROLLED_CODES, _CODES_PER_BLOCK):
        codes = ", ".join(
            code_template.format(f"get(words, {start + offset})")
            for offset in range(_CODES_PER_BLOCK)
        )
        blocks.append(f"if(size(words) > {start}, array({codes}), array())")
    # A block that is referenced twice gets its own generated method, short enough for the JVM to optimize.
    padded_size = " + ".join(f"size({block})" for block in blocks)
    head = f"slice(concat({', '.join(blocks)}), 1, least(size(words), {padded_size})) AS head"
    tail = f"slice(words, {_MAX_UNROLLED_CODES + 1}, size(words)) AS tail"
    other_columns = sets.drop("words").columns
    return (
        sets.withColumn("flips", xor_masks)
        .selectExpr(*other_columns, f"struct({head}, {tail}) AS parts")
        # Fetch the lookup table again in each projection. Passing it through would copy it into every row.
        .select(*other_columns, "parts.*", xor_masks.alias("flips"))
        .selectExpr(
            *other_columns,
            f"concat(head, transform(tail, word -> {code_template.format('word')})) AS codes",
        )
    )


def _bitmap(codes_column: str) -> Column:
    """Build a 64-bit bitmap by toggling one bit per code. The shift uses only the low six bits of each code."""
    return _xor_over(codes_column, "shiftleft(1L, {})")


def _xor_over(column: str, term_template: str = "{}") -> Column:
    """XOR the SQL expression ``term_template`` over all elements of the array ``column``.

    Spark interprets lambdas, so the leading terms are unrolled for codegen, in blocks that short arrays skip.
    """
    blocks = []
    for start in range(0, _MAX_UNROLLED_TERMS, _TERMS_PER_BLOCK):
        terms = (
            term_template.format(f"get({column}, {start + offset})")
            for offset in range(_TERMS_PER_BLOCK)
        )
        blocks.append((start, " ^ ".join(f"coalesce({term}, 0L)" for term in terms)))
    tail = f"slice({column}, {_MAX_UNROLLED_TERMS + 1}, size({column}))"
    blocks.append(
        (
            _MAX_UNROLLED_TERMS,
            f"aggregate({tail}, 0L, (total, element) -> total ^ {term_template.format('element')})",
        )
    )
    return F.expr(
        " ^ ".join(
            f"if(size({column}) > {start}, {block}, 0L)" for start, block in blocks
        )
    )


def _find_hot_buckets(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the lines in each candidate hot bucket, keyed by prefix word (``crowd``), and the highest sample count.

    Two prefix words are sampled from each line by the low bits of their codes, so near-duplicates mostly pick the same
    ones. Samples are counted per size band, since lines of very different sizes are never paired in the join.
    """
    banded = _with_low_bits(lines, "prefix", "lots", ShortType()).withColumn(
        "band", _size_band(col("size"))
    )
    samples = (
        get("prefix", array_position("lots", func("lots")) - 1)
        for func in (array_min, array_max)
    )
    counts = (
        banded.select("band", explode(array(*samples)).alias("crowd"))
        .groupBy("crowd", "band")
        .count()
    )
    hot_words, metrics = materialize_with_metrics(
        counts.filter(col("count") >= _HOT_BUCKET_THRESHOLD),
        "crowded-words",
        most=F.max("count"),
    )
    members = join_dimension(
        lines.withColumn("crowd", explode("prefix")), hot_words, ["crowd"], "left_semi"
    )
    return members, metrics["most"] or 0


def _pairs_with_earliest(buckets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Pair the earliest line ``a`` of each hot bucket with every other potentially similar line ``b`` in it."""
    buckets = settle(buckets.drop("prefix"), "line-crowds")
    earliest = (
        buckets.groupBy("crowd")
        .agg(F.min(struct(*_suffix_columns("a"))).alias("line"))
        .select("crowd", "line.*")
    )
    pairs = join_dimension(
        buckets.select("crowd", *_suffix_columns("b")),
        settle(earliest, "earliest-lines"),
        ["crowd"],
        "inner",
    )
    pairs = settle(
        pairs.filter(_precedes("a", "b") & _passes_bitmap_filter(min_jaccard)),
        "crowd-pairs",
    )
    return join_dimension(
        pairs,
        pairs.groupBy("crowd").count().filter(col("count") >= _HOT_BUCKET_THRESHOLD),
        ["crowd"],
        "left_semi",
    )


def _prefix_filter_pairs(
    lines: DataFrame,
    removed: DataFrame,
    hot_keys: Mapping[int, int],
    min_jaccard: Fraction,
) -> DataFrame:
    """Generate candidate pairs of lines ``a`` and ``b`` whose later line is not already in ``removed``."""
    min_overlap = min_jaccard / (1 + min_jaccard)
    flagged = lines.join(
        removed.withColumn("gone", lit(True)), ["id", "spot"], "left"
    ).fillna(False, ["gone"])
    entries = _build_prefix_index(flagged, min_jaccard)
    if not hot_keys:
        # Without salting, both join sides can reuse one shuffle, as long as their filters are not pushed below it.
        entries = _with_pushdown_barrier(entries.repartition("key"))
    entries = _unpack_shape(entries)
    # The smaller line of a pair shares a larger fraction of its words, so indexing a shorter prefix is enough.
    indexed = entries.filter(
        (col("role") == _GONE) | _meets_ratio("reach", min_overlap, "2 * size")
    )
    indexed = indexed.select("key", *_suffix_columns("a", _ENTRY_COLUMNS))
    probes = entries.filter(col("role") == _AT_HOME).select(
        "key", *_suffix_columns("b", _ENTRY_COLUMNS)
    )
    joined = salted_join(indexed, probes, ["key"], hot_keys)
    # The bitmap filter rejects nearly every pair, so the join's inner loop reads only the columns that filter needs.
    candidates = _with_pushdown_barrier(
        _unpack_shape(_unpack_shape(joined, "_a"), "_b").filter(
            _passes_bitmap_filter(min_jaccard)
        )
    )

    smaller_first = F.expr("size_a < size_b") | (
        F.expr("size_a = size_b") & _precedes("a", "b")
    )
    length_filter = _meets_ratio(
        "least(size_a, size_b)", min_jaccard, "greatest(size_a, size_b)"
    )
    positional_filter = _meets_ratio(
        "least(reach_a, reach_b)", min_overlap, "size_a + size_b"
    )
    order_filter = when(col("role_a") == _GONE, _precedes("a", "b")).otherwise(
        smaller_first
    )
    return candidates.filter(length_filter & positional_filter & order_filter)


def _with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Add an always-true filter that blocks predicate pushdown."""
    return rows.filter(spark_partition_id() >= 0)


def _build_prefix_index(lines: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Index each line under a join ``key`` for every prefix word and every size band that may contain a match.

    A line is matched against longer lines, bounded by its ``reach``: the number of its words from that prefix word on.
    Removed lines (``gone``) are not on the probe side, so they are also indexed in the bands of shorter lines.

    Each column costs eight bytes to shuffle and sort, so size, reach and role are packed into one ``shape`` column.
    """
    min_size = when(col("gone"), _ceil_fraction(min_jaccard, "size")).otherwise(
        col("size")
    )
    max_size = F.expr(f"size * {min_jaccard.denominator}L DIV {min_jaccard.numerator}")
    # Slightly underestimate the band's minimum size so that rounding error can only add a prefix word.
    band_min_size = f"ceil(power(2, band / {_BANDS_PER_DOUBLING}) * (1 - 1e-9))"
    prefix_len = (
        col("size")
        - _ceil_fraction(min_jaccard / (1 + min_jaccard), f"size + {band_min_size}")
        + 1
    )
    is_first_band = F.expr("band = first_band")
    band_prefix = when(is_first_band, col("prefix")).otherwise(
        F.slice("prefix", 1, prefix_len)
    )
    return (
        lines.withColumn("first_band", _size_band(min_size))
        .withColumn("band", explode(sequence("first_band", _size_band(max_size))))
        .withColumn(
            "role",
            when(col("gone"), _GONE).when(is_first_band, _AT_HOME).otherwise(_VISITING),
        )
        .select("*", posexplode(band_prefix).alias("position", "word"))
        .withColumn("key", F.expr("word ^ band"))
        .withColumn(
            "shape",
            F.expr(
                "shiftleft(bigint(size), 32) + shiftleft(bigint(size - position), 2) + role"
            ),
        )
        # Make the columns non-nullable so that Spark skips null checks.
        .withColumns(
            {
                name: coalesce(name, lit(0))
                for name in ("key", "id", "spot", "shape", "bits")
            }
        )
        .select("key", *_ENTRY_COLUMNS)
    )


def _unpack_shape(entries: DataFrame, suffix: str = "") -> DataFrame:
    """Unpack ``shape`` into ``size``, ``reach`` and ``role`` columns. All four names end in ``suffix``."""
    shape = f"shape{suffix}"
    fields = {
        "size": f"{shape} >> 32",
        "reach": f"({shape} & {2**32 - 1}) >> 2",
        "role": f"{shape} & 3",
    }
    return entries.withColumns(
        {name + suffix: F.expr(expr) for name, expr in fields.items()}
    )


def _size_band(size: Column) -> Column:
    return floor(_BANDS_PER_DOUBLING * log2(size)).cast("int")


def _passes_bitmap_filter(min_jaccard: Fraction) -> Column:
    """Check whether a pair can reach ``min_jaccard`` given its bitmaps (Sandes et al., 2020).

    Each word toggles one bit, so the Hamming distance is a lower bound on the number of differing words.
    """
    diff_bits = "bits_a ^ bits_b"
    rare_diff_bits = "coalesce(rare_bits_a ^ rare_bits_b, 0)"
    twice_max_overlap = f"size_a + size_b - bit_count({rare_diff_bits}) - bit_count({diff_bits} ^ {rare_diff_bits})"
    return _meets_ratio(
        twice_max_overlap, 2 * min_jaccard / (1 + min_jaccard), "size_a + size_b"
    )


def _later_matches(
    candidates: DataFrame,
    texts: DataFrame,
    min_jaccard: Fraction,
    fetch_by: str | None = None,
) -> DataFrame:
    """Verify candidate pairs on their full word sets and return the later line of each matching pair."""
    line_keys = F.expr("struct(id_a AS id, spot_a AS spot)"), F.expr(
        "struct(id_b AS id, spot_b AS spot)"
    )
    later = greatest(*line_keys).alias("later")
    pairs = candidates.select("id_a", "spot_a", "id_b", "spot_b").distinct()
    pairs, metrics = materialize_with_metrics(pairs, "line-pairs")
    if not metrics["count"]:
        return pairs.select(later).select("later.*")

    lookup_keys = _unpack_line_keys(pairs.select(inline(array(*line_keys))))
    lookup_keys = lookup_keys.groupBy(*_DOCUMENT_COLUMNS).agg(
        collect_set("number").alias("numbers")
    )
    lookup_keys, metrics = materialize_with_metrics(lookup_keys, "wanted-lines")
    # This filter is always true, but Spark only builds a runtime Bloom filter from a join side that has a predicate.
    lookup_keys = lookup_keys.filter(F.size("numbers") > 0)
    candidate_docs = texts.join(
        lookup_keys.hint(fetch_by) if fetch_by else lookup_keys, _DOCUMENT_COLUMNS
    )
    candidate_docs = candidate_docs.withColumn("lines", F.split("text", "\n"))
    # Select the lines before exploding, or each row would carry a copy of its whole document.
    selected_lines = "inline_outer(transform(numbers, number -> struct(number, get(lines, number)))) AS (number, content)"
    sets = candidate_docs.selectExpr(*_DOCUMENT_COLUMNS, selected_lines).select(
        "id",
        F.expr("shiftleft(text_hash, 32) + number AS spot"),
        array_distinct(
            transform(words(col("content")), lambda word: xxhash64(word))
        ).alias("words"),
    )
    with session_settings(texts.sparkSession, _bloom_filter_conf(metrics["count"])):
        sets = settle(sets, "line-sets")
    joined = pairs
    for side in "ab":
        keys = [f"id_{side}", f"spot_{side}"]
        joined = join_dimension(
            joined, sets.toDF(*keys, f"words_{side}"), keys, "inner", skew_of=pairs
        )
    # Derive the overlap from the union, which builds one hash set where an intersection builds two.
    total_size = "size(words_a) + size(words_b)"
    overlap = f"{total_size} - size(array_union(words_a, words_b))"
    matches = joined.filter(
        _meets_ratio(overlap, min_jaccard / (1 + min_jaccard), total_size)
    )
    return settle(matches.select(later).select("later.*").distinct(), "later-lines")


def _bloom_filter_conf(n_texts: int) -> dict[str, str]:
    """Return settings for a pre-shuffle Bloom filter, sized for ``n_texts`` since every task must deserialize it."""
    settings = {
        "applicationSideScanSizeThreshold": 0,
        "creationSideThreshold": "100m",
        "expectedNumItems": n_texts,
        "numBits": _BLOOM_BITS_PER_TEXT * n_texts,
    }
    return {
        f"spark.sql.optimizer.runtime.bloomFilter.{name}": str(value)
        for name, value in settings.items()
    }


def _retained_line_numbers(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect each document's line numbers that are in ``lines`` but not in ``duplicates``, as ``kept``.

    ``collect_list`` has a high per-row cost, so the numbers are first aggregated into one bitmask per 64 lines.
    """
    removed = _unpack_line_keys(duplicates).withColumn("is_matched", lit(True))
    numbers = (
        _unpack_line_keys(lines)
        .unionByName(removed, allowMissingColumns=True)
        .repartition(*_DOCUMENT_COLUMNS)
    )
    bit = "shiftleft(1L, number & 63)"
    masks = numbers.groupBy(*_DOCUMENT_COLUMNS, shiftright("number", 6)).agg(
        F.expr(f"bit_or({bit}) & ~bit_or(if(is_matched, {bit}, 0)) AS mask"),
        F.expr("sequence(min(number), max(number)) AS numbers"),
    )
    retained = masks.selectExpr(
        *_DOCUMENT_COLUMNS,
        "filter(numbers, number -> getbit(mask, number & 63) = 1) AS kept",
    )
    return retained.groupBy(*_DOCUMENT_COLUMNS).agg(
        flatten(collect_list("kept")).alias("kept")
    )


def _rebuild_documents(texts: DataFrame, text_column: str) -> DataFrame:
    """Rebuild each document from its blank lines and the lines listed in ``kept``."""
    split = texts.select(
        "others",
        coalesce("kept", array()).alias("kept"),
        F.split("text", "\n").alias("lines"),
    )
    # Lines listed in ``kept`` are never blank, so only check the rest.
    remaining = F.expr("array_except(sequence(0, array_size(lines) - 1), kept)")
    blank = F.filter(
        remaining,
        lambda number: ltrim(get("lines", number), lit(f" {_INLINE_WHITESPACE}")) == "",
    )
    split = split.withColumn(
        "blank", when(F.size("kept") == array_size("lines"), array()).otherwise(blank)
    )
    n_lines = F.expr("bigint(coalesce(array_size(lines) - array_size(blank), 0))")
    selected_lines = F.expr(
        "transform(sort_array(concat(kept, blank)), number -> get(lines, number))"
    )
    rebuilt = array_join(
        when(n_lines == F.size("kept"), col("lines")).otherwise(selected_lines), "\n"
    )
    document = (
        col("others")
        .withField(text_column, rebuilt)
        .withField("n_lines", n_lines)
        .withField("n_removed_lines", n_lines - F.size("kept"))
    )
    return split.select(document.alias("document")).select("document.*")


def _unpack_line_keys(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "id", "spot >> 32 AS text_hash", f"int(spot & {2**32 - 1}) AS number"
    )


def _suffix_columns(side: str, names: Sequence[str] = _LINE_COLUMNS) -> list[Column]:
    return [col(name).alias(f"{name}_{side}") for name in names]


def _precedes(left: str, right: str) -> Column:
    return F.expr(
        f"id_{left} < id_{right} OR (id_{left} = id_{right} AND spot_{left} < spot_{right})"
    )


def _meets_ratio(value: str, ratio: Fraction, total: str) -> Column:
    """Check ``value >= ratio * total`` for two SQL expressions, using integer arithmetic."""
    return F.expr(f"({value}) * {ratio.denominator}L >= ({total}) * {ratio.numerator}L")


def _ceil_fraction(ratio: Fraction, total: str) -> Column:
    """Compute ``ceil(ratio * total)`` for a SQL expression, using integer arithmetic."""
    return F.expr(
        f"(({total}) * {ratio.numerator}L + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )
