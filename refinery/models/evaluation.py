"""Time-based train/test splitting of reviews and model evaluation on the holdout set."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit, sqrt

from refinery.functions.times import utc_day
from refinery.plans.cleaning import STAR_SCALE
from refinery.sources.tables import Table

logger = logging.getLogger(__name__)

# Reviews written on or after this UTC day are held out by default.
HOLDOUT_START = date(2023, 1, 1)

# Default prediction when there is no training data.
NEUTRAL_STARS = sum(STAR_SCALE) / 2

PREDICTION_COLUMNS = ("review_id", "user_id", "business_id", "stars", "predicted_stars")


def split_by_time(
    reviews: DataFrame, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    """Split reviews into those before ``holdout_start`` (UTC) and those on or after it. Undated reviews are dropped."""
    day = utc_day("review_date")
    return reviews.filter(day < holdout_start), reviews.filter(day >= holdout_start)


def mean_stars(reviews: DataFrame) -> float:
    """Return the mean of ``stars``, or the midpoint of the scale if there are no ratings."""
    return reviews.agg(coalesce(avg("stars"), lit(NEUTRAL_STARS))).first()[0]


def clip_to_scale(stars: Column) -> Column:
    """Clip a prediction to the valid star range."""
    min_stars, max_stars = STAR_SCALE
    return least(greatest(stars, lit(float(min_stars))), lit(float(max_stars)))


def compute_rmse(predictions: DataFrame, training_mean: float) -> DataFrame:
    """Return one row with the RMSE of ``predicted_stars`` and of a baseline that predicts the training mean."""

    def rmse(predicted: Column) -> Column:
        return sqrt(avg((col("stars") - predicted) ** 2))

    return predictions.agg(
        count("*").alias("held_out_rows"),
        rmse(col("predicted_stars")).alias("model_rmse"),
        rmse(lit(training_mean)).alias("baseline_rmse"),
    )


def report_metrics(metrics: DataFrame, location: str) -> None:
    """Save a single row of metrics as a table and log it."""
    saved_metrics = Table(metrics.sparkSession, location).overwrite(metrics)
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", location, saved_metrics.first().asDict())
