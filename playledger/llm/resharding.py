"""Change the number or sizes of a dataset's shards with minimal data movement.

A shard is a list of Parquet files tracked in a manifest. Files are measured in blocks of consecutive rows. A
minimum-cost flow from the old shard sizes to the new shard capacities, with zero cost for data left in place, gives
the bytes to transfer between shards. Transfers are filled with blocks from the end of each old shard. Only files with
a moved block are rewritten. The new manifest references the rest in place, and no old file is modified or deleted.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction
from itertools import accumulate, groupby
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, struct
from pyspark.sql.types import StructType

from playledger.llm.min_cost_flow import solve_min_cost_flow
from playledger.operators.lookup import join_dimension
from playledger.sources.literals import literal_rows

_MANIFEST_SCHEMA = "file string, shard int, rows long"


@dataclass(frozen=True)
class ShardFile:
    """A manifest entry: a Parquet file's URI as reported by Spark, its shard and its row count."""

    file: str
    shard: int
    rows: int


@dataclass(frozen=True)
class Shards:
    """A sharded dataset. Row order within a shard follows the order of ``files``."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> "Shards":
        """Load a plain Parquet table as one shard per non-empty file, ordered by file path."""
        table = spark.read.option("recursiveFileLookup", True).parquet(path)
        counts = sorted(
            table.groupBy(table.metadataColumn("_metadata")["file_path"])
            .count()
            .collect()
        )
        return cls(
            spark,
            table.schema,
            [
                ShardFile(file, shard, n_rows)
                for shard, (file, n_rows) in enumerate(counts)
            ],
        )

    @classmethod
    def open(cls, spark: SparkSession, dataset_dir: str) -> "Shards":
        """Load a dataset from the manifest that :func:`reshard` wrote to ``dataset_dir``."""
        entries = (
            spark.read.parquet(f"{dataset_dir}/manifest")
            .orderBy("shard", "file")
            .collect()
        )
        return cls(
            spark,
            spark.read.parquet(f"{dataset_dir}/columns").schema,
            [ShardFile(*entry) for entry in entries],
        )

    def read(self) -> DataFrame:
        """Read all rows, adding ``shard`` and ``slot``, a contiguous zero-based row index within the shard."""
        file_offsets = []
        for shard, files in groupby(
            sorted(self.files, key=lambda entry: entry.shard), lambda entry: entry.shard
        ):
            files = list(files)
            first_slots = accumulate((entry.rows for entry in files), initial=0)
            file_offsets += [
                (entry.file, shard, slot) for entry, slot in zip(files, first_slots)
            ]
        offsets_df = literal_rows(
            self.spark, file_offsets, "file string, shard int, first_slot long"
        )
        indexed_row = (
            col("row")
            .withField("shard", col("shard"))
            .withField("slot", expr("first_slot + number"))
        )
        rows_df = self.located([entry.file for entry in self.files])
        return (
            join_dimension(rows_df, offsets_df, ["file"], "inner")
            .select(indexed_row.alias("row"))
            .select("row.*")
        )

    def located(self, files: Sequence[str]) -> DataFrame:
        """Read each record of ``files`` as a ``row`` struct with its source ``file`` and row index, ``number``."""
        escaped_paths = [
            re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(file)) for file in files
        ]
        rows_df = self.spark.read.schema(self.schema).parquet(*escaped_paths)
        metadata = rows_df.metadataColumn("_metadata")
        return rows_df.select(
            struct("*").alias("row"), metadata["file_path"], metadata["row_index"]
        ).toDF("row", "file", "number")


@dataclass(frozen=True)
class ReshardResult:
    """The new shards, the bytes moved per (source, target) shard pair, and the old files no longer referenced."""

    shards: Shards
    moved_bytes: dict[tuple[int, int], int]
    superseded: list[str]


def text_size(text_column: str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one byte for a separator."""
    return coalesce(octet_length(text_column), lit(0)).cast("long") + 1


def reshard(
    dataset: Shards,
    capacities: Sequence[float],
    out_dir: str,
    row_size: Column | None = None,
    move_cost: Callable[[int, int], int] = lambda source, target: 1,
    blocks_per_shard: int = 1024,
) -> ReshardResult:
    """Redistribute ``dataset`` over shards ``0, 1, ...`` in proportion to ``capacities``, writing to a new ``out_dir``.

    ``row_size`` defaults to :func:`text_size`; null counts as 0. ``move_cost`` is the cost of moving one byte between
    two different shards, such as their distance. Every row ends up unchanged in exactly one shard, regardless of its
    contents; duplicate rows are not co-located. Each transfer is accurate to within one block. Blocks are never
    split, so a very large row may overfill its shard. The plan holds ``blocks_per_shard`` entries per new shard, plus
    one per file. The manifest is written last, so an interrupted run leaves only the old shards visible.
    """
    if min(capacities, default=0) < 0 or not any(capacities):
        raise ValueError("capacities cannot be negative, and one must be positive")
    rows_per_block = max(
        1,
        sum(entry.rows for entry in dataset.files)
        // (blocks_per_shard * len(capacities)),
    )
    blocks = _measure_blocks(
        dataset, text_size() if row_size is None else row_size, rows_per_block
    )
    shard_by_file = {entry.file: entry.shard for entry in dataset.files}
    sources = np.array([shard_by_file[file] for file, _, _ in blocks], np.int64)
    sizes = np.array([block_bytes for _, _, block_bytes in blocks], np.int64)

    targets = assign_blocks(sources, sizes, capacities, move_cost)
    moved_bytes: dict[tuple[int, int], int] = {}
    for source, target, block_bytes in np.column_stack([sources, targets, sizes])[
        sources != targets
    ].tolist():
        moved_bytes[source, target] = moved_bytes.get((source, target), 0) + block_bytes
    affected_files = {blocks[index][0] for index in np.flatnonzero(sources != targets)}

    moves: dict[str, list[int]] = {file: [] for file in sorted(affected_files)}
    for (file, _, _), target in zip(blocks, targets.tolist()):
        if file in affected_files:
            moves[file].append(target)
    new_files = (
        _rewrite_blocks(dataset, moves, rows_per_block, f"{out_dir}/data")
        if moves
        else []
    )
    files = [
        entry for entry in dataset.files if entry.file not in affected_files
    ] + new_files
    dataset.spark.createDataFrame([], dataset.schema).limit(0).write.parquet(
        f"{out_dir}/columns"
    )
    literal_rows(dataset.spark, map(astuple, files), _MANIFEST_SCHEMA).coalesce(
        1
    ).write.parquet(f"{out_dir}/manifest")
    files.sort(key=lambda entry: (entry.shard, entry.file))
    return ReshardResult(
        Shards(dataset.spark, dataset.schema, files),
        moved_bytes,
        sorted(affected_files),
    )


def assign_blocks(
    sources: np.ndarray,
    sizes: np.ndarray,
    capacities: Sequence[float],
    move_cost: Callable[[int, int], int],
) -> np.ndarray:
    """Return the target shard of each block, given the blocks' source shards and sizes in file order."""
    shards = np.unique(sources).tolist()
    blocks_by_shard = [np.flatnonzero(sources == shard) for shard in shards]
    bounds = list(accumulate(map(Fraction, capacities), initial=0))
    demands = np.diff([bound * int(sizes.sum()) // bounds[-1] for bound in bounds])
    costs = [
        [0 if src == dst else move_cost(src, dst) for dst in range(len(demands))]
        for src in shards
    ]
    supplies = np.array([sizes[blocks].sum() for blocks in blocks_by_shard], np.int64)
    flow = solve_min_cost_flow(
        supplies, demands, np.array(costs, np.int64).reshape(-1, len(demands))
    )

    targets = sources.copy()
    for shard, blocks, amounts in zip(shards, blocks_by_shard, flow):
        # Retain blocks from the start of the shard so that fewer files are rewritten.
        outgoing = (
            np.setdiff1d(blocks, _take_blocks(blocks, sizes, amounts[shard]))
            if shard < len(amounts)
            else blocks
        )
        transfers = {
            target: amount
            for target, amount in enumerate(amounts.tolist())
            if amount and target != shard
        }
        for block, target in _distribute_blocks(
            outgoing, sizes, transfers or {int(demands.argmax()): 0}
        ).items():
            targets[block] = target
    return targets


def _distribute_blocks(
    blocks: np.ndarray, sizes: np.ndarray, remaining_bytes: dict[int, int]
) -> dict[int, int]:
    """Assign blocks to fill each target's ``remaining_bytes``: large blocks first, then the rest in sequential runs."""
    assignments: dict[int, int] = {}

    def assign_greedily(pending_blocks: np.ndarray) -> None:
        for block in pending_blocks[
            np.argsort(-sizes[pending_blocks], kind="stable")
        ].tolist():
            assignments[block] = max(remaining_bytes, key=remaining_bytes.get)
            remaining_bytes[assignments[block]] -= sizes[block]

    assign_greedily(blocks[sizes[blocks] * len(blocks) > 2 * sizes[blocks].sum()])
    for target in remaining_bytes:
        selected = _take_blocks(
            np.setdiff1d(blocks, list(assignments)), sizes, remaining_bytes[target]
        )
        assignments.update(dict.fromkeys(selected, target))
        remaining_bytes[target] -= sizes[selected].sum()
    assign_greedily(np.setdiff1d(blocks, list(assignments)))
    return assignments


def _take_blocks(
    blocks: np.ndarray, sizes: np.ndarray, remaining_bytes: int
) -> list[int]:
    """Select blocks in order, skipping those that do not fit, until under half an average block is left to fill."""
    selected = []
    tolerance = sizes[blocks].sum() // (2 * len(blocks) + 1)
    for block in blocks.tolist():
        if sizes[block] <= remaining_bytes:
            selected.append(block)
            remaining_bytes -= sizes[block]
        elif remaining_bytes <= tolerance:
            break
    return selected


def _measure_blocks(
    dataset: Shards, row_size: Column, rows_per_block: int
) -> list[tuple[str, int, int]]:
    """Return the file, block index and byte size of every block, in manifest order."""
    rows_df = dataset.located([entry.file for entry in dataset.files])
    key = _unique_column_name("place", dataset.schema)
    keyed = rows_df.select(
        struct("file", expr(f"number DIV {rows_per_block}").alias("block")).alias(key),
        "row.*",
    )
    block_sizes = keyed.groupBy(f"{key}.file", f"{key}.block").agg(
        coalesce(F.sum(row_size), lit(0))
    )
    file_order = {entry.file: index for index, entry in enumerate(dataset.files)}
    return sorted(
        map(tuple, block_sizes.collect()),
        key=lambda block: (file_order[block[0]], block[1]),
    )


def _rewrite_blocks(
    dataset: Shards, moves: dict[str, list[int]], rows_per_block: int, path: str
) -> list[ShardFile]:
    """Rewrite the files in ``moves``, partitioned by each block's target shard, and return the new manifest entries."""
    targets_df = literal_rows(
        dataset.spark, moves.items(), "file string, targets array<int>"
    )
    column = _unique_column_name("shard", dataset.schema)
    df = join_dimension(dataset.located(list(moves)), targets_df, ["file"], "inner")
    df.selectExpr(
        "row.*", f"targets[number DIV {rows_per_block}] AS {column}"
    ).write.parquet(path, partitionBy=column)
    written_df = dataset.spark.read.parquet(path)
    counts = written_df.groupBy(
        written_df.metadataColumn("_metadata")["file_path"], column
    ).count()
    return [ShardFile(*entry) for entry in counts.collect()]


def _unique_column_name(name: str, schema: StructType) -> str:
    while name in map(str.lower, schema.names):
        name += "_"
    return name
