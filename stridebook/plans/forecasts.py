"""Activity goal and duration models. Both are fitted on exact counts, so they do not depend on partitioning."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    try_divide,
    when,
)

from stridebook.functions.times import timestamp_literal
from stridebook.operators.lookup import lookup_join
from stridebook.operators.quantiles import histogram_quantiles, log_bin
from stridebook.session import materialize

# L2 regularization keeps the weights finite when the training data is small or perfectly separable.
RIDGE_PENALTY = 0.1
NEWTON_STEPS = 50

# A distance is plausible up to this factor below the sport's 5th percentile or above its 95th.
DISTANCE_TOLERANCE = 3.0
MIN_SESSIONS_FOR_PACE = 5
DEFAULT_DURATION_S = 3600.0


def forecast_goal_probability(
    activities: DataFrame, year: int, goal: int = 15
) -> DataFrame:
    """Predict the probability of `goal` activities by year end for each employee active in the first half of `year`.

    A logistic regression on the Q1 and Q2 counts is trained on the previous year. `reached` is the actual outcome,
    included for evaluation; the prediction uses no data after mid-year.
    """
    first_half = col("first_quarter") + col("second_quarter")
    features = [
        lit(1.0),
        log(first_half * 2 / goal),
        col("second_quarter") / first_half - 0.5,
    ]

    # Only employees below the goal have an uncertain outcome, so fewer than goal^2 distinct examples are collected.
    examples = (
        _half_year_counts(activities, year - 1, goal)
        .filter(first_half < goal)
        .groupBy("first_quarter", "second_quarter")
        .agg(count("*").alias("people"), count_if("reached").alias("successes"))
        .select("people", "successes", *features)
        .collect()
    )
    training_data = np.array(sorted(examples), dtype=float).reshape(
        -1, 2 + len(features)
    )
    weights = _fit_logistic(
        training_data[:, 2:], trials=training_data[:, 0], successes=training_data[:, 1]
    )

    logit = sum(feature * float(weight) for feature, weight in zip(features, weights))
    return _half_year_counts(activities, year, goal).select(
        "employee_id",
        first_half.alias("nb_first_half"),
        when(first_half >= goal, 1.0)
        .otherwise(F.round(1 / (1 + exp(-logit)), 6))
        .alias("probability"),
        "reached",
    )


def fit_duration_model(activities: DataFrame) -> DataFrame:
    """Compute the median duration, median pace in seconds per metre, and plausible distance range per sport.

    The row with a null `sport_type` aggregates all sports. Medians are robust to the outliers in the log.
    """
    duration = col("duree_s")
    distance = col("distance_m")
    measures = {
        "duration": duration,
        "distance": distance,
        "pace": try_divide(duration, distance),
    }
    bins = [log_bin(measure).alias(name) for name, measure in measures.items()]
    binned = activities.filter(duration > 0).select("sport_type", *bins)
    histogram = (
        binned.unpivot("sport_type", list(measures), "measure", "bin")
        .groupBy("sport_type", "measure", "bin")
        .count()
        .groupingSets(
            [("sport_type", "measure", "bin"), ("measure", "bin")],
            "sport_type",
            "measure",
            "bin",
        )
        .agg(F.sum("count").alias("count"))
    )
    quantiles = histogram_quantiles(
        histogram, ["sport_type", "measure"], {"low": 0.05, "median": 0.5, "high": 0.95}
    )

    def get_stat(measure: str, stat_col: str) -> Column:
        return F.max(when(col("measure") == measure, col(stat_col)))

    return quantiles.groupBy("sport_type").agg(
        get_stat("duration", "median").alias("typical_s"),
        when(
            get_stat("pace", "count") >= MIN_SESSIONS_FOR_PACE,
            get_stat("pace", "median"),
        ).alias("pace"),
        (get_stat("distance", "low") / DISTANCE_TOLERANCE).alias("shortest_m"),
        (get_stat("distance", "high") * DISTANCE_TOLERANCE).alias("longest_m"),
    )


def predict_durations(activities: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_s`: pace times distance if the distance is plausible, otherwise the sport's median duration."""
    distance = col("distance_m")
    pace_estimate = when(
        distance.between(col("shortest_m"), col("longest_m")), distance * col("pace")
    )
    global_median = (
        model.filter(col("sport_type").isNull()).select("typical_s").scalar()
    )
    prediction = coalesce(
        pace_estimate, "typical_s", global_median, lit(DEFAULT_DURATION_S)
    )
    with_model = lookup_join(activities, model, "sport_type", spread_by="id")
    return with_model.select(*activities.columns, prediction.alias("predicted_s"))


def predict_durations_since(activities: DataFrame, since: datetime) -> DataFrame:
    """Predict durations for activities starting at or after `since`, using a model fitted on earlier activities."""
    is_training = col("date_debut") < timestamp_literal(since)
    model = materialize(fit_duration_model(activities.filter(is_training)))
    predictions = predict_durations(activities.filter(~is_training), model)
    return predictions.select(
        col("id").alias("activity_id"), "sport_type", "duree_s", "predicted_s"
    )


def find_duration_outliers(activities: DataFrame, factor: float = 4.0) -> DataFrame:
    """Find durations that are 'missing', or 'too_short' or 'too_long' by over `factor` against a full-log model."""
    duration = col("duree_s")
    expected = col("predicted_s")
    problem = (
        when(duration.isNull() | (duration <= 0), "missing")
        .when(duration < expected / factor, "too_short")
        .when(duration > expected * factor, "too_long")
    )
    predictions = predict_durations(
        activities, materialize(fit_duration_model(activities))
    )
    output_cols = (
        col("id").alias("activity_id"),
        "employee_id",
        "sport_type",
        "distance_m",
        duration,
        expected,
    )
    return predictions.select(*output_cols, problem.alias("problem")).dropna(
        subset=["problem"]
    )


def _half_year_counts(activities: DataFrame, year: int, goal: int) -> DataFrame:
    start = col("date_debut")
    q1_start, q2_start, q3_start = (
        timestamp_literal(datetime(year, month, 1)) for month in (1, 4, 7)
    )
    return (
        activities.filter(
            (start >= q1_start) & (start < timestamp_literal(datetime(year + 1, 1, 1)))
        )
        .groupBy("employee_id")
        .agg(
            count_if(start < q2_start).alias("first_quarter"),
            count_if((start >= q2_start) & (start < q3_start)).alias("second_quarter"),
            (count("*") >= goal).alias("reached"),
        )
        .filter(col("first_quarter") + col("second_quarter") > 0)
    )


def _fit_logistic(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression on grouped examples with Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (successes - trials * probs) - RIDGE_PENALTY * weights
        hessian = (
            features.T * (trials * probs * (1 - probs))
        ) @ features + RIDGE_PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(hessian, gradient)
    return weights
