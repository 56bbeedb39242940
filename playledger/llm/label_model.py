"""Estimate the accuracies of labelling rules from their agreement alone (Dawid and Skene, 1979)."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting collects one row per distinct vote pattern, so at most 3 ** MAX_RULES rows regardless of corpus size.
MAX_RULES = 13

# Priors and their weight as a pseudo-count of documents. A rule rarely rejects a good text but detects only one kind
# of bad text. The priors also prevent a corpus with no bad texts from being split into two classes.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_WEIGHT = 20

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 10_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good document and the log-odds weights of each rule's good and bad votes.

        A rule that is no better than chance gets zero weight instead of having its votes inverted.
        """
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            good_weights.clip(min=0),
            bad_weights.clip(max=0),
        )

    def probability_good(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its vote array. Abstentions are ignored."""
        prior, good_weights, bad_weights = self.log_odds()
        logit = lit(prior)
        for rule, weights in enumerate(
            zip(bad_weights.tolist(), [0.0] * len(good_weights), good_weights.tolist())
        ):
            logit += lit(list(weights))[votes[rule] - BAD]
        return 1 / (1 + exp(-logit))


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the model to all of ``votes_df`` by expectation-maximisation. Its ``votes`` column has one entry per rule."""
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"the model takes 1 to {MAX_RULES} rules")
    patterns = votes_df.groupBy("votes").count().toArrow()
    votes = patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, n_rules)
    counts = patterns["count"].to_numpy()
    good_votes = (votes == GOOD).astype(float)
    bad_votes = (votes == BAD).astype(float)

    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        np.full(n_rules, _PRIOR_ACCURACY_ON_GOOD),
        np.full(n_rules, _PRIOR_ACCURACY_ON_BAD),
    )
    posterior = np.zeros(len(counts))
    for _ in range(_MAX_ITERATIONS):
        prior, good_weights, bad_weights = model.log_odds()
        previous = posterior
        posterior = 1 / (
            1 + np.exp(-prior - good_votes @ good_weights - bad_votes @ bad_weights)
        )
        if np.allclose(previous, posterior, rtol=0, atol=_TOLERANCE):
            return model
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        model = LabelModel(
            _smoothed_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE),
            _smoothed_rate(
                good_counts @ good_votes,
                good_counts @ (good_votes + bad_votes),
                _PRIOR_ACCURACY_ON_GOOD,
            ),
            _smoothed_rate(
                bad_counts @ bad_votes,
                bad_counts @ (good_votes + bad_votes),
                _PRIOR_ACCURACY_ON_BAD,
            ),
        )
    _log.warning(
        "the label model had not converged after %d iterations", _MAX_ITERATIONS
    )
    return model


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)
