"""Detect and redact credentials: high-recall regexes find candidates, and a random forest filters false positives.

The forest is trained once on labelled findings and then shipped to the executors, so a scan is a single pass with no
shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from playledger.llm.batches import map_text_batches, build_struct_array
from playledger.llm.forest import Forest
from playledger.llm.secret_candidates import (
    CANDIDATE_PATTERN,
    DEFAULT_DICTIONARY,
    Candidate,
    features,
    find_candidates,
)
from playledger.workspace import cached

_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct(
        [("start", pa.int32()), ("length", pa.int32()), ("probability", pa.float64())]
    )
)
_SCAN_RESULT_SCHEMA = "n_candidates long, secrets array<struct<start int, length int, probability double>>, redacted string"


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using a trained random forest and the dictionary used to extract its training features."""

    forest: Forest
    dictionary: frozenset[str] = DEFAULT_DICTIONARY
    min_probability: float = 0.5
    marker: str = "[SECRET]"

    def redact(
        self, docs: DataFrame, text_column: str = "text", path_column: str | None = None
    ) -> DataFrame:
        """Replace each candidate whose probability of being a secret is at least ``min_probability`` with ``marker``.

        Rows are scanned independently and none are dropped. Adds ``n_candidates`` and ``secrets``, which lists each
        secret's ``start`` and ``length`` in code points of the original text, and its ``probability``. A null text
        stays null and has no candidates or secrets. A null path is treated as empty.
        """
        scan = map_text_batches(
            docs.sparkSession,
            self._scan,
            _SCAN_RESULT_SCHEMA,
            text_column,
            path_column or lit(""),
        )
        redacted = (
            col("document")
            .withField(
                text_column, coalesce("scan.redacted", col("document")[text_column])
            )
            .withField("n_candidates", col("scan.n_candidates"))
            .withField("secrets", col("scan.secrets"))
        )
        scanned = docs.select(struct("*").alias("document"), scan.alias("scan"))
        return scanned.select(redacted.alias("document")).select("document.*")

    def _scan(self, texts: pa.Array, paths: pa.Array) -> pa.StructArray:
        matched_rows = np.flatnonzero(
            pc.match_substring_regex(texts, CANDIDATE_PATTERN)
        ).tolist()
        hits = [
            (row, *hit)
            for row in matched_rows
            for hit in find_candidates(texts[row].as_py(), paths[row].as_py())
        ]
        secrets: list[list[tuple[int, int, float]]] = [[] for _ in texts]
        if hits:
            feature_matrix = np.array(
                [features(candidate, self.dictionary) for _, _, candidate in hits],
                float,
            )
            for (row, start, candidate), probability in zip(
                hits, self.forest.probability(feature_matrix).tolist()
            ):
                if probability >= self.min_probability:
                    secrets[row].append((start, len(candidate.value), probability))
        redacted = [
            (
                self.marker.join(_split_around_spans(text.as_py(), spans))
                if spans
                else None
            )
            for text, spans in zip(texts, secrets)
        ]
        return build_struct_array(
            n_candidates=np.bincount(
                np.array([row for row, _, _ in hits], np.int64), minlength=len(texts)
            ),
            secrets=pa.array(secrets, _SECRETS_ARROW_TYPE),
            redacted=pa.array(redacted, pa.string()),
        )


def train_scanner(
    findings: DataFrame,
    dictionary: frozenset[str] = DEFAULT_DICTIONARY,
    n_trees: int = 40,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretScanner:
    """Train a scanner on ``findings`` with columns ``value``, ``before``, ``after``, ``path`` and label ``is_secret``.

    Rows with a null label are dropped, and other nulls are treated as empty strings. Both classes must be present.
    """

    def featurize(*columns: pa.Array) -> pa.ListArray:
        candidates = map(Candidate, *(column.to_pylist() for column in columns))
        feature_matrix = np.array(
            [features(candidate, dictionary) for candidate in candidates], float
        )
        return pa.array(list(feature_matrix), pa.list_(pa.float64()))

    spark = findings.sparkSession
    vectors = array_to_vector(
        map_text_batches(spark, featurize, "array<double>", *Candidate._fields)
    ).alias("features")
    labelled = findings.dropna(subset="is_secret").select(
        vectors, col("is_secret").cast("double").alias("label")
    )
    with cached(labelled) as training_df:
        if tuple(training_df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
            raise ValueError("the findings must include both secrets and false alarms")
        model = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, seed=seed
        ).fit(training_df)
    return SecretScanner(Forest.of(spark, model), dictionary)


def _split_around_spans(
    text: str, spans: list[tuple[int, int, float]]
) -> Iterator[str]:
    position = 0
    for start, length, _ in spans:
        yield text[position:start]
        position = start + length
    yield text[position:]
