"""Quality filtering with weak supervision: heuristic rules vote, and their accuracies are estimated from the corpus.

Each rule is a labelling function that checks one text signal and votes good, votes bad or abstains. A Dawid-Skene
(1979) label model is fitted to the votes on all documents by expectation-maximisation, without ground-truth labels.
A document's quality is its posterior probability of being good, so no single rule can veto a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, struct, when

from playledger.llm.arrays import Words, factorize_tuples, split_words
from playledger.llm.batches import map_text_batches, build_struct_array
from playledger.llm.frames import settle
from playledger.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_plain_words",
    "n_capital_words",
    "n_emphatic_words",
    "n_echo_words",
    "n_top_word",
)


@dataclass(frozen=True)
class Rule:
    """A labelling function that applies thresholds to ``measure``, a SQL expression over the signals.

    Votes good at or below ``good_to``, votes bad at or above ``bad_from``, and abstains in between. Also abstains on
    texts shorter than ``min_words`` words, where ratios are unreliable.
    """

    name: str
    measure: str
    good_to: float
    bad_from: float
    min_words: int = 20

    def vote(self) -> Column:
        """Return this rule's vote as an expression over the ``SIGNALS`` columns."""
        measure = when(col("n_words") >= max(self.min_words, 1), expr(self.measure))
        return (
            when(measure >= self.bad_from, BAD)
            .when(measure <= self.good_to, GOOD)
            .otherwise(ABSTAIN)
        )


# None of these rules depends on a language-specific vocabulary.
DEFAULT_RULES = (
    Rule("symbols", "n_symbols / n_words", 0.05, 0.2),
    Rule("words_without_letters", "1 - n_letter_words / n_words", 0.1, 0.3),
    Rule("cluttered_words", "1 - n_plain_words / n_words", 0.15, 0.3),
    Rule("capitals", "n_capital_words / n_words", 0.15, 0.4),
    Rule("emphasis", "n_emphatic_words / n_words", 0.03, 0.15),
    Rule("word_length", "abs(word_chars / n_words - 5.75)", 2, 3.5),
    Rule("dominant_word", "n_top_word / n_words", 0.15, 0.25),
    Rule("echoes", "n_echo_words / n_words", 0.12, 0.25),
    Rule("repeated_phrases", "n_repeat_words / n_words", 0.3, 0.6),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.2, 0.6),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Quality filter settings: the rules, the probability threshold, and hard limits that override the votes."""

    rules: Sequence[Rule] = DEFAULT_RULES
    min_probability: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50

    def votes(self) -> Column:
        """Return all rule votes as an array expression over the ``SIGNALS`` columns."""
        return array(*(rule.vote() for rule in self.rules))

    def judge(self, signals: DataFrame, model: LabelModel) -> DataFrame:
        """Add ``base_failed``, ``kept`` and ``quality`` (the probability of being good) to ``signals``."""
        n_words = col("n_words")
        quality = model.probability_good(self.votes())
        base_failed = (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        is_kept = ~base_failed & (quality >= self.min_probability)
        return signals.withColumns(
            {"base_failed": base_failed, "kept": is_kept, "quality": quality}
        )


def score_quality(
    docs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``SIGNALS`` and :meth:`QualityPolicy.judge` columns for each row of ``docs``.

    Scoring uses only the text, so null ids and duplicate rows get no special handling. A text without words has zero
    for every signal and fails the minimum word count. The probability threshold is inclusive.
    """
    signals = docs.select(
        col(id_column).alias("id"),
        text_signals(docs.sparkSession, text_column).alias("signals"),
    )
    signals = settle(signals.select("id", "signals.*"), "quality-signals")
    return policy.judge(signals, _fit_quality_model(signals, policy)).withColumnRenamed(
        "id", id_column
    )


def filter_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy(), text_column: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_quality` marks as kept, unchanged.

    Signals are computed twice, once to fit the model and once to filter, to avoid shuffling the texts.
    """
    signals_struct = text_signals(docs.sparkSession, text_column).alias("signals")
    signals = docs.select(struct("*").alias("document"), signals_struct).select(
        "document", "signals.*"
    )
    return (
        policy.judge(signals, _fit_quality_model(signals, policy))
        .filter("kept")
        .select("document.*")
    )


def text_signals(spark: SparkSession, text: Column | str) -> Column:
    """Return a struct column with the counts listed in ``SIGNALS``.

    - ``word_chars``: code points in words. ``n_symbols``: characters among ``#*$%&|<>``.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    - ``n_letter_words``, ``n_plain_words``: words with a letter; words of letters and ordinary punctuation.
    - ``n_capital_words``, ``n_emphatic_words``: uppercase words; words with a run of symbols, ``!`` or ``?``.
    - ``n_echo_words``: words equal to either of the previous two. ``n_top_word``: count of the most frequent word.
    """
    return map_text_batches(
        spark, _count_signals, ", ".join(f"{name} long" for name in SIGNALS), text
    )


def _fit_quality_model(signals: DataFrame, policy: QualityPolicy) -> LabelModel:
    return fit_label_model(
        signals.select(policy.votes().alias("votes")), len(policy.rules)
    )


def _count_signals(texts: pa.Array) -> pa.StructArray:
    words = Words.of(split_words(texts))

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return words.sum_per_text(
            vocab_values.to_numpy(zero_copy_only=False)[words.codes]
        )

    def count_matches(pattern: str) -> np.ndarray:
        return sum_over_words(pc.match_substring_regex(words.vocabulary, pattern))

    doc_word_codes = factorize_tuples(words.owners, words.codes)
    is_local_repeat = np.zeros(len(doc_word_codes), bool)
    for lag in (1, 2):
        is_local_repeat[lag:] |= doc_word_codes[lag:] == doc_word_codes[:-lag]
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts, words.owners, np.bincount(doc_word_codes)[doc_word_codes]
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    return build_struct_array(
        n_words=words.counts,
        word_chars=sum_over_words(pc.utf8_length(words.vocabulary)),
        n_symbols=sum_over_words(
            pc.count_substring_regex(words.vocabulary, r"[#*$%&|<>]")
        ),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=words.sum_per_text(
            _in_repeated_window(doc_word_codes, words.window_starts(3))
        ),
        n_lines=n_lines,
        n_letter_words=count_matches(r"\pL"),
        n_plain_words=count_matches(
            r"""^[\p{Ps}\p{Pi}"'¿¡]?\pL[\pL\pM'’-]*[\p{Pe}\p{Pf}"']?[.,;:!?]?[\p{Pe}\p{Pf}"']?$"""
        ),
        n_capital_words=sum_over_words(pc.utf8_is_upper(words.vocabulary)),
        n_emphatic_words=count_matches(r"[#*$%&|<>!?]{2}"),
        n_echo_words=words.sum_per_text(is_local_repeat),
        n_top_word=top_word_counts,
    )


def _in_repeated_window(doc_word_codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    trigram_codes = factorize_tuples(
        *(doc_word_codes[starts + offset] for offset in range(3))
    )
    repeated_starts = starts[np.bincount(trigram_codes)[trigram_codes] > 1]
    is_covered = np.zeros(len(doc_word_codes), bool)
    for offset in range(3):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = Words.of(pc.split_pattern(texts, "\n"))
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.vocabulary), "").to_numpy(
        zero_copy_only=False
    )[lines.codes]
    is_first = (
        np.diff(
            np.maximum.accumulate(factorize_tuples(lines.owners, lines.codes)),
            prepend=-1,
        )
        > 0
    )
    return lines.sum_per_text(has_word), lines.sum_per_text(has_word & is_first)
