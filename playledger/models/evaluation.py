"""Backtest results: model predictions and their scores against a simple baseline on held-out plays."""

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from playledger.sources.literals import literal_rows
from playledger.sources.tables import publish

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MetricScore:
    """Model and baseline values of a ``metric`` over held-out ``cases``. A value is None if the metric is undefined."""

    metric: str
    cases: int
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class BacktestResult:
    """Predictions and score from training on a subset of the plays and evaluating on the rest."""

    predictions: DataFrame
    score: MetricScore

    def report(self, location: str, name: str) -> None:
        """Log the score and write it to the single-row table ``<name>_score`` in ``location``."""
        logger.info("%s: %s", name, self.score)
        schema = "metric STRING, cases BIGINT, model DOUBLE, baseline DOUBLE"
        publish(
            literal_rows(self.predictions.sparkSession, [astuple(self.score)], schema),
            location,
            f"{name}_score",
        )
