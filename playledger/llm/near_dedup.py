"""Near-duplicate detection using circulant MinHash (Li and Li, 2022), LSH banding and exact Jaccard verification.

Documents with identical shingle sets are reduced to one representative. Those that share a band form a bucket, whose
best-connected member is its *hub*, and all buckets with the same hub form a *star*. A star's texts are compared in
bounded-size blocks that each include the hub, and a block emits one edge per document rather than one per pair. The
cost for a group of near duplicates is therefore linear in its size, not quadratic.

In a multi-block star, members not connected to the hub (flagged ``stray``) may still match a member of another block.
Unless they have too many unique shingles to match, they are compared with every block, so no connection is missed.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from playledger.graphs.components import connected_components
from playledger.llm.arrays import (
    Words,
    hash_tuples,
    build_list_array,
    factorize_values,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from playledger.llm.batches import map_text_batches, build_struct_array
from playledger.llm.frames import settle, materialize_with_metrics
from playledger.operators.lookup import join_dimension

# Shingles are hashed into a universe of this size for the signatures only. Verification uses their 64-bit hashes.
_UNIVERSE_SIZE = 2**22
_SHINGLES_PER_STEP = 1024

# Target block size in documents. A document above the shingle count below is weighted proportionally more.
BLOCK_DOCUMENTS = 256
_SHINGLES_PER_DOCUMENT = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """The near-duplicate similarity criteria and the MinHash LSH parameters for candidate generation.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** rows) ** bands``. With the default bands
    that is 1.3e-7 at 0.8 and 6.5e-11 at 0.85.
    """

    shingle_words: int = 5
    min_jaccard: Fraction = Fraction(4, 5)
    bands: int = 40
    rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

        A text shorter than a shingle yields one shingle, and a text without words yields none.
        """
        words = Words.of(split_words(pc.ascii_lower(texts)))
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        ends = np.repeat(words.offsets[1:], counts)
        hashes = np.append(words.hashes(), np.uint64(0))
        word_indices = (
            np.where(starts + step < ends, starts + step, -1)
            for step in range(self.shingle_words)
        )
        shingles = hash_tuples(*(hashes[indices] for indices in word_indices))
        sorted_shingles = (
            np.sort(shingles[start:stop])
            for start, stop in pairwise(lengths_to_offsets(counts))
        )
        return [
            np.concatenate([arr[:1], arr[1:][arr[1:] != arr[:-1]]])
            for arr in sorted_shingles
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set.

        Coordinate ``k`` is the minimum of the second permutation, shifted by ``k``, over the permuted set.
        """
        first_perm, second_perm_shifts = _permutations(
            self.seed, self.bands * self.rows
        )
        permuted = first_perm[shingles % np.uint64(_UNIVERSE_SIZE)]
        minima = np.full(self.bands * self.rows, _UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(permuted), _SHINGLES_PER_STEP):
            np.minimum(
                minima,
                second_perm_shifts[permuted[start : start + _SHINGLES_PER_STEP]].min(
                    axis=0
                ),
                out=minima,
            )
        return minima

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_shingles``, 128-bit shingle set ``digest`` and LSH bucket per band (``bands``)."""
        shingle_sets = self.shingle_sets(texts)
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets]
        ).reshape(-1, self.bands, self.rows)
        buckets = hash_tuples(
            *np.moveaxis(signatures, 2, 0), np.arange(self.bands, dtype=np.uint64)
        )
        return build_struct_array(
            n_shingles=np.array([len(shingles) for shingles in shingle_sets], np.int64),
            digest=pa.array(
                [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ]
            ),
            bands=build_list_array(
                buckets.ravel().view(np.int64), np.full(len(shingle_sets), self.bands)
            ),
        )


def near_duplicate_groups(
    docs: DataFrame,
    method: CirculantMinHash = CirculantMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row of ``docs``.

    ``component_id`` is the smallest id in a connected component of near duplicates, and only that document is
    ``kept``. Texts without words never match. Neither do rows with a null id, which are kept with a null component.
    Rows that share an id are treated as one document and get the same component.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        make_valid_utf8(text_column).alias("text"),
    )
    sketch = map_text_batches(
        docs.sparkSession,
        method.sketch,
        "n_shingles long, digest binary, bands array<long>",
        "text",
    )
    sketches = settle(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*"), "sketches"
    )

    eligible = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    shingle_sets = eligible.groupBy("digest", "n_shingles", "bands").agg(
        F.min("id").alias("id"), F.max("id").alias("last_id")
    )
    shingle_sets = settle(shingle_sets, "shingle-sets")
    representatives = settle(
        shingle_sets.filter("id != last_id").selectExpr("digest", "id AS target"),
        "copied-sets",
    )
    exact_edges = join_dimension(
        eligible.selectExpr("digest", "id AS source"),
        representatives,
        ["digest"],
        "inner",
    ).drop("digest")

    edges = settle(
        exact_edges.union(
            _find_near_duplicate_edges(shingle_sets, texts, method, block_documents)
        ).filter("source != target"),
        "links",
    )
    components = connected_components(
        edges.selectExpr("explode(array(source, target)) AS node").distinct(), edges
    )
    component_id = coalesce("group_id", "id")
    return sketches.join(components, col("id") == col("node"), "left").select(
        col("id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: CirculantMinHash = CirculantMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicate_groups` marks as ``kept``, unchanged.

    Rows that share an id are deduplicated to one with the longest text. All rows with a null id are retained.
    """
    duplicates = near_duplicate_groups(docs, method, id_column, text_column).filter(
        "NOT kept"
    )
    keyed_docs = docs.filter(col(id_column).isNotNull()).select(
        col(id_column).alias("id"), struct("*").alias("row")
    )
    text = col("row")[text_column]
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(octet_length(text).desc(), xxhash64(text))
    )
    duplicates = settle(duplicates.select(col(id_column).alias("id")), "near-copies")
    deduplicated = (
        keyed_docs.join(duplicates, "id", "left_anti")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.select("row.*").union(docs.filter(col(id_column).isNull()))


def _find_near_duplicate_edges(
    shingle_sets: DataFrame,
    texts: DataFrame,
    method: CirculantMinHash,
    block_documents: int,
) -> DataFrame:
    """Return verified edges between distinct shingle sets, with the same connectivity as all similar candidate pairs."""
    assignments = settle(
        _assign_blocks(_assign_bucket_hubs(shingle_sets), block_documents), "star-seats"
    )
    # This is the only shuffle of the full corpus. Use a hash join to avoid sorting it.
    candidate_ids = assignments.select("id").distinct().hint("shuffle_hash")
    texts = settle(
        texts.join(candidate_ids, "id", "left_semi").distinct(), "star-texts"
    )
    tile_id = expr("explode(if(id = hub, sequence(0L, blocks - 1), array(block)))")
    tiles = assignments.withColumn("tile", tile_id)
    edges, metrics = materialize_with_metrics(
        _compare(tiles, texts, method),
        "block-links",
        strays=count_if(expr("target != hub AND blocks > 1")),
    )
    if not metrics["strays"]:
        return edges.select("source", "target")

    unmatched = edges.filter("target != hub AND blocks > 1").selectExpr(
        "hub", "source AS id", "true AS stray"
    )
    to_recheck = join_dimension(
        assignments,
        settle(unmatched.select("hub").distinct(), "open-stars"),
        ["hub"],
        "left_semi",
    )
    to_recheck = (
        to_recheck.join(unmatched, ["hub", "id"], "left")
        .fillna(False, ["stray"])
        .drop("block", "blocks")
    )
    tiles = _build_unmatched_tiles(
        _filter_by_shingle_overlap(to_recheck, texts, method), block_documents
    )
    return edges.union(_compare(tiles, texts, method)).select("source", "target")


def _assign_bucket_hubs(shingle_sets: DataFrame) -> DataFrame:
    """Pair each ``id`` with the ``hub`` of every bucket that it shares with another shingle set."""
    entries = shingle_sets.select("id", "n_shingles", explode("bands").alias("bucket"))
    shared_buckets = settle(
        entries.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("id"))
    members = settle(
        join_dimension(entries, shared_buckets, ["bucket"], "inner").withColumn(
            "company", total_bucket_size
        ),
        "bucket-members",
    )
    hubs = members.groupBy("bucket").agg(
        expr("min_by(id, struct(-company, id)) AS hub")
    )
    return (
        join_dimension(members, hubs, ["bucket"], "inner")
        .select("hub", "id", "n_shingles")
        .distinct()
    )


def _assign_blocks(
    members: DataFrame, block_documents: int, *extra_keys: str
) -> DataFrame:
    """Hash-partition each (``hub``, ``extra_keys``) group, adding its block count ``blocks`` and each row's ``block``."""
    members = settle(members, "star-members")
    weighted_count = F.sum(
        greatest(col("n_shingles") / _SHINGLES_PER_DOCUMENT, lit(1.0))
    )
    block_counts = members.groupBy("hub", *extra_keys).agg(
        ceil(weighted_count / block_documents).alias("blocks")
    )
    return join_dimension(
        members, block_counts, ["hub", *extra_keys], "inner"
    ).withColumn("block", pmod(xxhash64("id"), "blocks"))


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, method: CirculantMinHash
) -> DataFrame:
    """Keep the members that share enough shingles with the rest of their star to possibly match another member.

    Members already connected to the hub need no edges to each other, so they count as a single shingle ``holder``.
    This prunes documents that only have a passage in common, regardless of how many there are.
    """

    def compute_shingles(batch: pa.Array) -> pa.ListArray:
        return pa.array(
            [shingles.view(np.int64) for shingles in method.shingle_sets(batch)],
            pa.list_(pa.int64()),
        )

    shingles = explode(
        map_text_batches(texts.sparkSession, compute_shingles, "array<long>", "text")
    ).alias("shingle")
    postings = members.join(texts, "id").select(
        "hub", expr("if(stray, id, hub) AS holder"), shingles
    )
    holders = postings.groupBy("hub", "shingle").agg(
        F.min("holder").alias("id"), F.max("holder").alias("last_id")
    )
    unique_counts = (
        holders.filter("id = last_id AND id != hub")
        .groupBy("hub", "id")
        .agg(count("*").alias("own"))
    )
    shared_count = col("n_shingles") - coalesce("own", lit(0))
    threshold = method.min_jaccard
    meets_threshold = (
        shared_count * threshold.denominator >= col("n_shingles") * threshold.numerator
    )
    return (
        members.join(unique_counts, ["hub", "id"], "left")
        .filter(meets_threshold)
        .drop("own")
    )


def _build_unmatched_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Pair each block of unmatched members with every block of its star, assigning one ``tile`` per pair."""
    assignments = settle(
        _assign_blocks(members, block_documents, "stray"), "stray-seats"
    )
    block_counts = assignments.groupBy("hub").agg(
        expr("max(if(stray, blocks, 0)) AS stray_blocks"),
        expr("max(if(stray, 0, blocks)) AS other_blocks"),
    )
    block_pairs = join_dimension(
        assignments, block_counts.filter("stray_blocks > 0"), ["hub"], "inner"
    ).selectExpr(
        "hub",
        "id",
        "if(stray, block, stray_blocks + block) AS block",
        "stray_blocks + other_blocks AS blocks",
        "explode(sequence(0L, stray_blocks + if(stray, other_blocks, 0) - 1)) AS partner",
    )
    return block_pairs.withColumn(
        "tile", expr("least(block, partner) * blocks + greatest(block, partner)")
    )


def _compare(tiles: DataFrame, texts: DataFrame, method: CirculantMinHash) -> DataFrame:
    tile_texts = tiles.select("hub", "tile", "blocks", "id").join(texts, "id")
    schema = "hub long, blocks long, source long, target long"
    return tile_texts.groupBy("hub", "tile").applyInArrow(
        lambda block: _link_block(method, block), schema
    )


def _link_block(method: CirculantMinHash, block: pa.Table) -> pa.Table:
    """Emit an edge from each document to its component's root in the block: the hub if connected, else the minimum id."""
    ids = block["id"].to_numpy()
    order = np.lexsort([ids, ids != block["hub"][0].as_py()])
    is_similar = _similarity_matrix(
        method.shingle_sets(block["text"].take(order).combine_chunks()),
        method.min_jaccard,
    )
    labels, prev_labels = np.arange(len(ids)), None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels
        labels = np.where(is_similar, labels, labels[:, None]).min(axis=1)
        labels = labels[labels]
    edges = {"source": ids[order], "target": ids[order][labels]}
    return pa.table({"hub": block["hub"], "blocks": block["blocks"], **edges})


def _similarity_matrix(
    shingle_sets: list[np.ndarray], min_jaccard: Fraction
) -> np.ndarray:
    """Flag the pairs of sets that meet ``min_jaccard``, using an incidence matrix product over shared shingles."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    codes = factorize_values(np.concatenate(shingle_sets))
    is_shared = np.bincount(codes) > 1
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared[codes]]
    chunk_ids, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]], 4 * _SHINGLES_PER_STEP
    )
    intersection = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros(
            (len(shingle_sets), columns[in_chunk].max() + 1), np.float32
        )
        incidence[set_indices[in_chunk], columns[in_chunk]] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    return (intersection > 0) & (
        intersection * min_jaccard.denominator >= union * min_jaccard.numerator
    )


@cache
def _permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and, per element, the second one's values under ``coordinates`` circular shifts."""
    rng = np.random.RandomState(seed)
    first_perm, second_perm = (
        rng.permutation(np.arange(_UNIVERSE_SIZE, dtype=np.uint32)) for _ in range(2)
    )
    return first_perm, sliding_window_view(
        np.concatenate([second_perm, second_perm[: coordinates - 1]]), coordinates
    )
