"""Forecast the next window's article count for each region and entity."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsvane.functions.times import to_whole_seconds
from newsvane.operators.rollup import (
    count_distinct_articles,
    latest_window,
    assign_windows,
)
from newsvane.session import materialize
from newsvane.settings import WINDOW

LOOKBACK_WINDOWS = 4


def forecast_latest_window(mentions: DataFrame) -> DataFrame:
    """Return the predicted and actual article counts for the latest window.

    The model is a log-scale linear regression on the entity's regional and global article counts
    in each of the previous four windows. It is trained on all windows before the latest.
    """
    features = materialize(_build_lag_features(mentions))
    history = features.where(F.col("window_start") < F.col("newest"))
    latest = features.where(F.col("window_start") == F.col("newest"))
    if history.isEmpty():
        forecast = latest.withColumn("prediction", F.log1p("last_articles"))
    else:
        feature_cols = [name for name in features.columns if name.startswith("log_")]
        assemble = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform
        model = LinearRegression(solver="normal", regParam=1e-6).fit(
            assemble(history).withColumn("label", F.log1p("actual_articles"))
        )
        forecast = model.transform(assemble(latest))
    return forecast.select(
        "region",
        "entity",
        "window_start",
        "last_articles",
        "actual_articles",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_articles"),
    )


def _build_lag_features(mentions: DataFrame) -> DataFrame:
    """Build lag features for each region, entity and window with a mention in its lookback period."""

    def sum_articles_at_lag(lag: int) -> Column:
        return F.sum(F.when(F.col("lag") == lag, F.col("articles")).otherwise(0))

    lags = range(1, LOOKBACK_WINDOWS + 1)
    target_start = F.unix_seconds("window_start") + F.col("lag") * to_whole_seconds(
        WINDOW
    )
    cross_region_window = Window.partitionBy("entity", "window_start")
    lookback_total = sum(F.col(f"lag_{lag}") for lag in lags)
    counts = {f"lag_{lag}": F.col(f"lag_{lag}") for lag in lags} | {
        "recent": lookback_total
    }
    return (
        count_distinct_articles(
            assign_windows(mentions), "region", "entity", "window_start"
        )
        .withColumn("lag", F.explode(F.lit([0, *lags])))
        .groupBy(
            "region", "entity", F.timestamp_seconds(target_start).alias("window_start")
        )
        .agg(*(sum_articles_at_lag(lag).alias(f"lag_{lag}") for lag in (0, *lags)))
        .where(lookback_total > 0)
        .select(
            "region",
            "entity",
            "window_start",
            F.col("lag_1").alias("last_articles"),
            F.col("lag_0").alias("actual_articles"),
            *(F.log1p(count).alias(f"log_{name}") for name, count in counts.items()),
            *(
                F.log1p(F.sum(count).over(cross_region_window)).alias(
                    f"log_world_{name}"
                )
                for name, count in counts.items()
            ),
        )
        .withColumn("newest", latest_window(mentions))
    )
