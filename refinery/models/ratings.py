"""Baseline rating model: stars = global mean + user bias + business bias."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from refinery.functions.strings import is_present
from refinery.models.evaluation import (
    HOLDOUT_START,
    PREDICTION_COLUMNS,
    clip_to_scale,
    mean_stars,
    report_metrics,
    split_by_time,
    compute_rmse,
)
from refinery.operators.joins import join_on
from refinery.plans.cleaning import is_valid_star_rating, build_review_facts
from refinery.plans.integration import PAIR_KEY
from refinery.sources.inputs import read_input
from refinery.sources.scratch import materialize, resolve_output_folder
from refinery.sources.tables import Table

_CHECKPOINT_INTERVAL = 3


@dataclass(frozen=True)
class BiasModel:
    """Global ``mean``, per-user ``user_bias``, and per-business ``num_raters``, ``avg_stars`` and ``business_bias``."""

    mean: float
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls, reviews: DataFrame, iterations: int, shrinkage: float = 5
    ) -> "BiasModel":
        """Fit business and user biases by alternating least squares, with user biases initialised to zero.

        Reviews are averaged into one rating per user-business pair. ``shrinkage`` acts as a pseudo-count
        of zero-bias ratings, which regularises the estimates for ids with few ratings towards zero.
        """
        ratings = materialize(
            reviews.filter(is_present(*PAIR_KEY))
            .groupBy(*PAIR_KEY)
            .agg(avg("stars").alias("stars"))
        )
        global_mean = mean_stars(ratings)

        def estimate_bias(fixed_bias_column: str) -> Column:
            return F.sum(col("stars") - global_mean - col(fixed_bias_column)) / (
                count("*") + shrinkage
            )

        def fit_business_biases(ratings_with_bias: DataFrame) -> DataFrame:
            return ratings_with_bias.groupBy("business_id").agg(
                count("*").alias("num_raters"),
                avg("stars").alias("avg_stars"),
                estimate_bias("user_bias").alias("business_bias"),
            )

        def fit_user_biases(businesses: DataFrame) -> DataFrame:
            ratings_with_bias = join_on(
                ratings, businesses, ["business_id"], match_nulls=True
            )
            return ratings_with_bias.groupBy("user_id").agg(
                estimate_bias("business_bias").alias("user_bias")
            )

        businesses = fit_business_biases(ratings.withColumn("user_bias", lit(0.0)))
        for iteration in range(1, iterations):
            if iteration > 1 and (iteration - 1) % _CHECKPOINT_INTERVAL == 0:
                businesses = materialize(businesses)
            businesses = fit_business_biases(
                join_on(
                    ratings, fit_user_biases(businesses), ["user_id"], match_nulls=True
                )
            )
        businesses = materialize(businesses)
        return cls(global_mean, fit_user_biases(businesses), businesses)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_stars``. Missing or unseen users and businesses get zero bias."""
        with_biases = join_on(
            join_on(df, self.users, ["user_id"], "left"),
            self.businesses,
            ["business_id"],
            "left",
        )
        prediction = clip_to_scale(
            self.mean + zeroifnull("user_bias") + zeroifnull("business_bias")
        )
        return with_biases.select(*df.columns, prediction.alias("predicted_stars"))

    def adjusted_ratings(self) -> DataFrame:
        """Return each business's raw average rating and its expected rating from a zero-bias user."""
        adjusted_stars = self.mean + col("business_bias")
        return self.businesses.select(
            "business_id",
            "num_raters",
            "avg_stars",
            adjusted_stars.alias("adjusted_stars"),
        )


def rating_bias_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's rating adjusted for user bias."""
    reviews = build_review_facts(read_input(spark, data_dir, "review_raw")).filter(
        is_valid_star_rating()
    )
    return BiasModel.fit(reviews, iterations=10).adjusted_ratings()


def rating_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict holdout ratings from user and business biases, and write the predictions and their RMSE."""
    out_dir = resolve_output_folder(spark, out_dir)
    reviews = build_review_facts(read_input(spark, data_dir, "review_raw")).filter(
        is_valid_star_rating()
    )
    reviews = materialize(
        reviews.select("review_id", *PAIR_KEY, "stars", "review_date")
    )
    train_df, holdout_df = split_by_time(reviews, holdout_start)
    predictions = (
        BiasModel.fit(train_df, iterations=2)
        .predict(holdout_df)
        .select(*PREDICTION_COLUMNS)
    )
    predictions = Table(spark, f"{out_dir}/rating_prediction").overwrite(predictions)
    report_metrics(
        compute_rmse(predictions, mean_stars(train_df)),
        f"{out_dir}/rating_prediction_error",
    )
    return predictions
