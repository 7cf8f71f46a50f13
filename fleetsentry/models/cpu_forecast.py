"""A fleet-wide linear model that forecasts each host's next CPU reading."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import array, avg, col, greatest, lag, lit, when

from fleetsentry.functions.clock import seconds_between
from fleetsentry.operators.ordered import with_lookback_columns, time_slice
from fleetsentry.plans.performance.cpu import cpu_series

# Window sizes, in samples, of the moving averages that are compared with the previous reading.
_MOVING_AVERAGE_WINDOWS = (2, 4, 8, 16, 32)

# L2 regularization strength. Its effect diminishes as the training set grows.
_RIDGE_PENALTY = 200.0


def build_forecast_examples(samples: DataFrame, max_gap_seconds: int = 10) -> DataFrame:
    """Return samples within `max_gap_seconds` of the previous one, with lag features as `inputs`.

    Features use only earlier samples and are relative to the previous reading, so one model fits
    hosts at any load level.
    """

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        previous_cpu = lag("cpu_p").over(window)
        moving_averages = (
            avg("cpu_p").over(window.rowsBetween(-length, -1))
            for length in _MOVING_AVERAGE_WINDOWS
        )
        return {
            "previous_time": lag("event_time").over(window),
            "previous_cpu": previous_cpu,
            "inputs": array(*(mean - previous_cpu for mean in moving_averages)),
        }

    series = cpu_series(samples)
    time_bucket = time_slice("event_time")
    return (
        with_lookback_columns(
            series,
            ["agent_ip"],
            "event_time",
            time_bucket,
            max(_MOVING_AVERAGE_WINDOWS),
            build_lag_features,
        )
        .filter(seconds_between("previous_time", "event_time") <= max_gap_seconds)
        .drop("previous_time")
    )


def train_forecaster(examples: DataFrame, model_path: str) -> None:
    """Fit and save a ridge regression that predicts the change from the previous reading.

    The L2 penalty is applied as one synthetic row per feature, so the model predicts no change
    when there is no training data.
    """
    label = (col("cpu_p") - col("previous_cpu")).alias("label")
    feature_indices = range(len(_MOVING_AVERAGE_WINDOWS))
    scaled_one_hot = array(
        *(
            when(col("id") == i, _RIDGE_PENALTY**0.5).otherwise(0.0)
            for i in feature_indices
        )
    )
    penalty_rows = examples.sparkSession.range(
        len(feature_indices), numPartitions=1
    ).select(scaled_one_hot, lit(0.0))
    train_df = examples.select("inputs", label).union(penalty_rows)
    regression = LinearRegression(solver="normal", fitIntercept=False)
    regression.fit(train_df.withColumn("features", array_to_vector("inputs"))).save(
        model_path
    )


def forecast_cpu(examples: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_cpu` using the saved model."""
    model = LinearRegressionModel.load(model_path)
    predictions = model.transform(
        examples.withColumn("features", array_to_vector("inputs"))
    )
    predicted_cpu = greatest(col("previous_cpu") + col("prediction"), lit(0.0))
    return predictions.select(
        "agent_ip",
        "event_time",
        "cpu_p",
        "previous_cpu",
        predicted_cpu.alias("predicted_cpu"),
    )
