"""Popularity-based recommendations, weighted by the states a user has visited.

A business's score is its share of its state's visits times the user's visit count in that state, plus
its share of all visits times a small pseudo-count. Within a state, the ranking is the same for every
user. A user's exact top candidates therefore come from the top of a few popularity rankings (identified
by the ``chart`` column), which avoids a cross join of users and businesses.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    desc,
    every,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from refinery.functions.strings import is_present
from refinery.models.evaluation import HOLDOUT_START, report_metrics, split_by_time
from refinery.operators.combine import union_sparse
from refinery.operators.joins import join_on, semi_join
from refinery.operators.ranking import add_running_totals, top_n_per_group
from refinery.plans.cleaning import clean_businesses, get_valid_reviews
from refinery.plans.integration import PAIR_KEY
from refinery.session import compute_num_partitions
from refinery.sources.inputs import read_inputs
from refinery.sources.scratch import materialize, resolve_output_folder
from refinery.sources.tables import Table

LIST_SIZE = 10

# Users are hashed into salt buckets (``lane``) of about this many visits. Each visit yields several candidates.
_VISITS_PER_LANE = 100_000


def score_candidates(
    visits: DataFrame, businesses: DataFrame, size: int, global_weight: float = 3
) -> DataFrame:
    """Return unvisited pairs with ``score`` and business ``popularity``, covering each user's top ``size`` by either.

    ``visits`` must be distinct user-business pairs. A user who has visited n businesses in a ranking is joined
    to its top ``size`` + n entries, which leaves ``size`` unvisited ones if the ranking has that many.

    All users join to the top of the same few rankings, so the join is salted by user. Each salt bucket gets a
    copy of the pages it needs, and the bucket count scales with the visits, which bounds the work per task.
    """
    num_visits = visits.count()
    num_salts = compute_num_partitions(
        visits.sparkSession, num_visits, _VISITS_PER_LANE
    )
    states = (
        businesses.filter(is_present("state"))
        .groupBy("business_id")
        .agg(F.min("state").alias("state"))
    )
    ranking_scope = explode(array_distinct(array("state", lit(None)))).alias("chart")
    scoped_visits = join_on(visits, states, ["business_id"], "left").select(
        *PAIR_KEY, ranking_scope
    )

    rankings = scoped_visits.groupBy("chart", "business_id").agg(
        count("*").alias("popularity")
    )
    rankings = add_running_totals(
        rankings, ["chart"], [desc("popularity"), "business_id"], lit(1)
    )
    # Materialize so Spark knows the totals are small and joins them without shuffling users by ranking.
    totals = materialize(
        rankings.groupBy("chart").agg(F.sum("popularity").alias("chart_visits"))
    )

    users = scoped_visits.groupBy("user_id", "chart").agg(count("*").alias("known"))
    users = join_on(users, totals, ["chart"], match_nulls=True)
    max_rank = col("known") + size
    users = users.withColumn("page", explode(sequence(_page(lit(1)), _page(max_rank))))
    users = materialize(
        users.withColumn("lane", pmod(xxhash64("user_id"), lit(num_salts)))
    )
    pages = users.select("chart", "page", "lane").distinct()
    salted = join_on(
        rankings.withColumn("page", _page(col("running"))),
        pages,
        ["chart", "page"],
        match_nulls=True,
    )
    joined = join_on(
        users,
        salted,
        ["chart", "page", "lane"],
        match_nulls=True,
        where=col("running") <= max_rank,
    )
    state_weight = when(
        col("chart").isNotNull(), col("known") / col("chart_visits")
    ).otherwise(0)
    score = col("popularity") * (state_weight + global_weight / max(num_visits, 1))
    pairs = union_sparse(
        joined.select(*PAIR_KEY, "popularity", score.alias("score")), visits
    )
    # Repartition before aggregating: the join's tasks are sized by its user rows, not its much larger output.
    candidates = (
        pairs.repartition(num_salts, "user_id")
        .groupBy(*PAIR_KEY)
        .agg(
            F.max("score").alias("score"),
            F.max("popularity").alias("popularity"),
            every(col("score").isNotNull()).alias("new"),
        )
    )
    return candidates.filter("new").drop("new")


def select_top_candidates(
    candidates: DataFrame, score_column: str, size: int
) -> DataFrame:
    """Return each user's top ``size`` candidates by descending ``score_column``, breaking ties by business id."""
    top_candidates = top_n_per_group(
        candidates, ["user_id"], [desc(score_column), "business_id"], size
    )
    return top_candidates.select("user_id", "place", "business_id")


def compute_hit_rates(lists: dict[str, DataFrame], test_visits: DataFrame) -> DataFrame:
    """Return one row with the number of test users and, per list, the fraction with a recommended test visit."""
    for name, recommendations in lists.items():
        test_visits = join_on(
            test_visits,
            recommendations.select(*PAIR_KEY, lit(1).alias(name)),
            PAIR_KEY,
            "left",
        )
    user_hits = test_visits.groupBy("user_id").agg(
        *(zeroifnull(F.max(name)).alias(name) for name in lists)
    )
    return user_hits.agg(
        count("*").alias("test_users"),
        *(avg(name).alias(f"{name}_hit_share") for name in lists),
    )


def _page(position: Column) -> Column:
    """Map a rank to its page, used as a join key. Pages grow slowly, keeping both their count and size small."""
    return floor(sqrt(position) / 4)


def business_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Recommend ten unreviewed businesses per user, and write them and their hit rate against a popularity baseline."""
    out_dir = resolve_output_folder(spark, out_dir)
    raw_businesses, raw_reviews = read_inputs(
        spark, data_dir, "business_raw", "review_raw"
    )
    reviews_by_pair = (
        get_valid_reviews(raw_reviews).filter(is_present(*PAIR_KEY)).groupBy(*PAIR_KEY)
    )
    first_reviews = materialize(
        reviews_by_pair.agg(F.min("review_date").alias("review_date"))
    )
    train_visits, holdout_visits = (
        df.select(*PAIR_KEY) for df in split_by_time(first_reviews, holdout_start)
    )
    candidates = materialize(
        score_candidates(train_visits, clean_businesses(raw_businesses), LIST_SIZE)
    )
    recommendations = select_top_candidates(candidates, "score", LIST_SIZE)
    recommendations = Table(spark, f"{out_dir}/business_recommendations").overwrite(
        recommendations
    )

    baseline = select_top_candidates(
        semi_join(candidates, holdout_visits, ["user_id"]), "popularity", LIST_SIZE
    )
    test_visits = semi_join(holdout_visits, train_visits, ["user_id"])
    metrics = compute_hit_rates(
        {"model": recommendations, "baseline": baseline}, test_visits
    )
    report_metrics(metrics, f"{out_dir}/business_recommendation_hits")
    return recommendations
