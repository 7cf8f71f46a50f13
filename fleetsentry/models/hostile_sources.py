"""A classifier for hostile login sources, trained on analyst verdicts."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from fleetsentry.functions.clock import time_bucket_index, seconds_between, utc_date
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.plans.detection.rules import FAILURE_WINDOW_SECONDS
from fleetsentry.plans.detection.tuning import get_latest_verdicts
from fleetsentry.sources.storage import Storage


def build_source_features(events: DataFrame) -> DataFrame:
    """Compute `failures`, `logins` and the `inputs` feature array for each login source.

    The features describe behaviour only and exclude the source's IP address.
    """
    is_failure = has_event_type("auth_failure")
    source_stats = (
        events.filter(
            has_event_type("auth_failure", "auth_success") & all_not_null("source_ip")
        )
        .groupBy("source_ip")
        .agg(
            count_if(is_failure).alias("failures"),
            count_if(~is_failure).alias("logins"),
            count_distinct("user_name").alias("users"),
            count_distinct("agent_ip").alias("hosts"),
            count_distinct(
                time_bucket_index("event_time", FAILURE_WINDOW_SECONDS)
            ).alias("windows"),
            seconds_between(F.min("event_time"), F.max("event_time")).alias("lifetime"),
        )
    )
    attempts = col("failures") + col("logins")
    features = [
        *map(col, source_stats.columns[1:]),
        col("failures") / attempts,
        try_divide(attempts, "users"),
        try_divide(attempts, "windows"),
        col("lifetime") / attempts,
    ]
    feature_array = array(*(zeroifnull(feature).cast("double") for feature in features))
    return source_stats.select(
        "source_ip", "failures", "logins", feature_array.alias("inputs")
    )


def with_verdicts(sources: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add each source's latest conclusive verdict as `hostile` and its split as `data_role`.

    Verdicts from the last review day are held out as 'test'. Earlier ones are assigned to 'train'.
    """
    last_review_date = verdicts.agg(utc_date(F.max("reviewed_at"))).scalar()
    data_role = (
        when(col("hostile").isNull(), "unlabelled")
        .when(utc_date("reviewed_at") == last_review_date, "test")
        .otherwise("train")
    )
    joined_df = sources.join(get_latest_verdicts(verdicts), "source_ip", "left")
    return joined_df.select(*sources.columns, "hostile", data_role.alias("data_role"))


def train_classifier(sources: DataFrame, model_path: str, seed: int = 1) -> None:
    """Fit a random forest on the 'train' split and save it. Do nothing if the split is empty.

    Regressing on 0/1 labels estimates the fraction of similar sources that are hostile, and works
    even with a single class. The minimum leaf size limits the impact of occasional wrong labels.
    """
    train_df = sources.filter(col("data_role") == "train").select(
        array_to_vector("inputs").alias("features"),
        col("hostile").cast("double").alias("label"),
    )
    if not train_df.isEmpty():
        forest = RandomForestRegressor(
            numTrees=40, maxDepth=5, minInstancesPerNode=3, seed=seed
        )
        forest.fit(train_df).save(model_path)


def score_sources(sources: DataFrame, model_path: str) -> DataFrame:
    """Add a `score` between 0 and 1 using the saved model, or 0.5 if no model exists yet."""
    if not Storage(sources.sparkSession).exists(model_path):
        return sources.drop("inputs").withColumn("score", lit(0.5))
    model = RandomForestRegressionModel.load(model_path).setPredictionCol("score")
    scored_df = model.transform(
        sources.withColumn("features", array_to_vector("inputs"))
    )
    return scored_df.drop("inputs", "features")


def evaluate_on_test_set(scored_df: DataFrame) -> dict[str, float | None]:
    """Return class counts for the 'test' split, plus ROC AUC if both classes are present."""
    test_df = scored_df.filter(col("data_role") == "test")
    n_hostile, n_benign = test_df.agg(
        count_if("hostile"), count_if(~col("hostile"))
    ).first()
    auc = None
    if n_hostile and n_benign:
        labelled_df = test_df.withColumn("label", col("hostile").cast("double"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            labelled_df
        )
    return {"n_hostile": n_hostile, "n_benign": n_benign, "area_under_roc": auc}
