"""Star rating prediction from review text, using ridge regression on normalised term frequencies."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, coalesce, col, lit

from refinery.models.evaluation import (
    HOLDOUT_START,
    NEUTRAL_STARS,
    PREDICTION_COLUMNS,
    clip_to_scale,
    mean_stars,
    report_metrics,
    split_by_time,
    compute_rmse,
)
from refinery.operators.terms import prepare_tokens
from refinery.plans.cleaning import VOTE_COLUMNS, clean_reviews, is_valid_star_rating
from refinery.sources.inputs import read_inputs
from refinery.sources.scratch import materialize, resolve_output_folder
from refinery.sources.tables import Table


def predict_from_words(
    train_df: DataFrame,
    df: DataFrame,
    num_features: int = 1 << 17,
    l2_penalty: float = 1.0,
    max_iter: int = 50,
) -> DataFrame:
    """Fit a model of ``stars`` on the token arrays in ``text``, and add ``predicted_stars`` to ``df``.

    Tokens are hashed into ``num_features`` features, so rare terms are kept and no vocabulary is
    built. Training runs at most ``max_iter`` L-BFGS iterations over the full training set.
    """
    num_rows = train_df.count()
    if not num_rows:
        return df.withColumn("predicted_stars", lit(NEUTRAL_STARS))
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=num_features),
        Normalizer(inputCol="counts", outputCol="features"),
        LinearRegression(
            labelCol="stars",
            regParam=l2_penalty / num_rows,
            standardization=False,
            maxIter=max_iter,
        ),
    ]
    tokens = array_remove(coalesce("text", array()), "")
    model = Pipeline(stages=stages).fit(train_df.withColumn("words", tokens))
    predictions = model.transform(df.withColumn("words", tokens))
    return predictions.select(
        *df.columns, clip_to_scale(col("prediction")).alias("predicted_stars")
    )


def review_stars_from_text(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict holdout ratings from preprocessed review text, and write the predictions and their RMSE."""
    out_dir = resolve_output_folder(spark, out_dir)
    raw_reviews, stop_words = read_inputs(spark, data_dir, "review_raw", "stop_words")
    reviews = (
        clean_reviews(raw_reviews).filter(is_valid_star_rating()).drop(*VOTE_COLUMNS)
    )
    train_df, holdout_df = split_by_time(
        materialize(prepare_tokens(reviews, "text", stop_words)), holdout_start
    )
    predictions = predict_from_words(train_df, holdout_df).select(*PREDICTION_COLUMNS)
    predictions = Table(spark, f"{out_dir}/review_stars_from_text").overwrite(
        predictions
    )
    report_metrics(
        compute_rmse(predictions, mean_stars(train_df)),
        f"{out_dir}/review_stars_from_text_error",
    )
    return predictions
