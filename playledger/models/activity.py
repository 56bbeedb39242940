"""Listener activity models: lapse (churn) prediction and weekly play forecasting.

Both models train on *snapshots*. A snapshot takes its features from a listener's plays before a given midnight and
its label from their plays from then on. Snapshot 0 is taken at the cutoff and is used for prediction. Training
snapshots are taken early enough that their label windows also end before the cutoff.

The cutoff is midnight at the start of the date ``cutoff_days`` before the latest date. With ``cutoff_days=-1`` the
models use the full history and predict future activity, so the outcomes and scores are not yet meaningful.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, exp, expr, lit, to_date

from playledger.analytics.habits import daily_plays
from playledger.models.evaluation import BacktestResult, MetricScore
from playledger.session import run_concurrently
from playledger.workspace import materialize_and_measure

logger = logging.getLogger(__name__)

_RIDGE_PENALTY = 0.001

# Expected number of active days missed since the listener's last play, given their usual activity rate.
_MISSED_DAYS_EXPR = "silent_days * active_days / tenure"
_LAPSE_FEATURES = (
    "log1p(recent_plays)",
    "log1p(recent_days)",
    "log1p(silent_days)",
    "log1p(tenure)",
    "ln(active_days / tenure)",
    f"log1p({_MISSED_DAYS_EXPR})",
)

# Weekly play rates over four weeks, twelve weeks and the full tenure. The last is zero after three inactive weeks.
_WEEKLY_RATE_FEATURES = (
    "plays_28 * 7 / least(greatest(tenure, 7), 28)",
    "plays_84 * 7 / least(greatest(tenure, 7), 84)",
    "IF(silent_days <= 21, all_plays * 7 / greatest(tenure, 7), 0)",
)

# At this many plays per week, the previous week alone estimates a listener's rate about as well as their history does.
_HIGH_ACTIVITY_RATE = 350


def backtest_lapse(
    plays: DataFrame,
    cutoff_days: int = 28,
    quiet_days: int = 28,
    training_snapshots: int = 6,
) -> BacktestResult:
    """Predict which of the listeners active in the ``quiet_days`` before the cutoff will lapse.

    A listener lapses if they have no plays on the cutoff date or in the ``quiet_days`` after it.
    The model is a logistic regression; the baseline ranks listeners by fewest recent plays.
    """
    snapshots = _build_snapshots(
        plays,
        cutoff_days=cutoff_days,
        horizon=quiet_days + 1,
        count=training_snapshots,
        recent_plays=f"sum(IF(age BETWEEN 1 AND {quiet_days}, plays, 0))",
        recent_days=f"count_if(age BETWEEN 1 AND {quiet_days})",
    )
    snapshots, metrics = materialize_and_measure(
        snapshots.filter("recent_plays > 0").withColumn(
            "label", expr("double(later_plays = 0)")
        ),
        "lapse-snapshots",
        training_rate=expr("avg(IF(snapshot > 0, label, NULL))"),
        test_rate=expr("avg(IF(snapshot = 0, label, NULL))"),
        cases=expr("count_if(snapshot = 0)"),
    )
    if _has_both_classes(metrics["training_rate"]):
        log_odds = _fit_linear_model(
            LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=30, tol=1e-4),
            snapshots,
            _LAPSE_FEATURES,
        )
    else:
        log_odds = expr(f"ln({_MISSED_DAYS_EXPR})")
    test_snapshot = snapshots.filter("snapshot = 0").withColumn(
        "lapse_probability", 1 / (1 + exp(-log_odds))
    )

    def compute_auc(risk_expr: str) -> float | None:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
        scored = test_snapshot.selectExpr("label", f"double({risk_expr}) AS risk")
        return (
            evaluator.evaluate(scored)
            if _has_both_classes(metrics["test_rate"])
            else None
        )

    risk_exprs = ("lapse_probability", "-recent_plays")
    auc_scores = run_concurrently(
        plays.sparkSession,
        (partial(compute_auc, risk_expr) for risk_expr in risk_exprs),
    )
    predictions = test_snapshot.selectExpr(
        "listener_id", "recent_plays", "later_plays = 0 AS lapsed", "lapse_probability"
    )
    return BacktestResult(
        predictions,
        MetricScore("area under the ROC curve", metrics["cases"], *auc_scores),
    )


def backtest_weekly_plays(
    plays: DataFrame, cutoff_days: int = 21, training_snapshots: int = 8
) -> BacktestResult:
    """Forecast each listener's plays in the seven days starting at the cutoff.

    The baseline repeats the previous week. The model uses weighted least squares to learn how far to shrink that
    towards the listener's long-term rates. Shrinkage is damped for highly active accounts, whose previous week is
    already a reliable estimate.
    """
    snapshots = _build_snapshots(
        plays,
        cutoff_days=cutoff_days,
        horizon=7,
        count=training_snapshots,
        previous_plays="sum(IF(age BETWEEN 1 AND 7, plays, 0))",
        plays_28="sum(IF(age BETWEEN 1 AND 28, plays, 0))",
        plays_84="sum(IF(age BETWEEN 1 AND 84, plays, 0))",
        all_plays="sum(IF(age >= 1, plays, 0))",
    )
    snapshots, metrics = materialize_and_measure(
        snapshots.withColumn("label", expr("double(later_plays - previous_plays)")),
        "weekly-snapshots",
        spread=expr("var_pop(IF(snapshot > 0, label, NULL))"),
    )
    four_week_rate = _WEEKLY_RATE_FEATURES[0]
    damping = f"1 + pow({four_week_rate} / {_HIGH_ACTIVITY_RATE}, 2)"
    shrinkage_features = [
        f"({rate} - previous_plays) / ({damping})" for rate in _WEEKLY_RATE_FEATURES
    ]
    correction = lit(0.0)
    if metrics["spread"]:
        weighted = snapshots.withColumn("weight", expr(f"1 / (1 + {four_week_rate})"))
        correction = _fit_linear_model(
            LinearRegression(
                weightCol="weight", regParam=_RIDGE_PENALTY, solver="normal"
            ),
            weighted,
            shrinkage_features,
        )

    test_snapshot = snapshots.filter("snapshot = 0").withColumn(
        "correction", correction
    )
    predictions = test_snapshot.selectExpr(
        "listener_id",
        "previous_plays",
        "later_plays AS actual_plays",
        "greatest(previous_plays + correction, 0) AS forecast_plays",
    )
    mse_exprs = (
        f"avg(pow({forecast} - actual_plays, 2))"
        for forecast in ("forecast_plays", "previous_plays")
    )
    return BacktestResult(
        predictions,
        MetricScore(
            "mean squared error",
            *predictions.selectExpr("count(*)", *mse_exprs).first(),
        ),
    )


def _build_snapshots(
    plays: DataFrame, cutoff_days: int, horizon: int, count: int, **features: str
) -> DataFrame:
    """Build snapshots ``horizon`` days apart, with one row per ``snapshot`` and listener who played before it.

    ``features`` are SQL aggregates over the listener's daily plays, where ``age`` is 1 on the day before the snapshot.
    ``later_plays`` counts the plays in the ``horizon`` days starting at the snapshot.
    """
    latest_date = plays.agg(to_date(F.max("timestamp_id"))).scalar()
    return (
        daily_plays(plays)
        .withColumn("age_at_cutoff", datediff(latest_date, "play_date") - cutoff_days)
        .withColumn("snapshot", expr(f"explode(sequence(0, {count}))"))
        .withColumn("age", expr(f"age_at_cutoff - snapshot * {horizon}"))
        .filter(col("age") > -horizon)
        .groupBy("listener_id", "snapshot")
        .agg(
            expr("sum(IF(age < 1, plays, 0)) AS later_plays"),
            expr("min(IF(age >= 1, age, NULL)) AS silent_days"),
            expr("count_if(age >= 1) AS active_days"),
            F.max("age").alias("tenure"),
            *(expr(f"{aggregate} AS {name}") for name, aggregate in features.items()),
        )
        .filter("active_days > 0")
    )


def _fit_linear_model(
    estimator: LinearRegression | LogisticRegression,
    snapshots: DataFrame,
    features: Sequence[str],
) -> Column:
    """Fit a linear model to the training snapshots and return it as a column expression over ``features``."""
    columns = [expr(feature) for feature in features]
    model = estimator.fit(
        snapshots.filter("snapshot > 0").withColumn(
            "features", array_to_vector(array(*columns))
        )
    )
    if model.summary.totalIterations >= estimator.getMaxIter():
        logger.warning(
            "the regression had not converged at the limit of %d iterations",
            estimator.getMaxIter(),
        )
    terms = (
        column * weight
        for column, weight in zip(columns, model.coefficients.toArray().tolist())
    )
    return sum(terms, start=lit(model.intercept))


def _has_both_classes(positive_rate: float | None) -> bool:
    return positive_rate is not None and 0 < positive_rate < 1
