"""Build and analyse the user friendship graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from refinery.functions.strings import is_present
from refinery.operators.cleaning import explode_list, strip_non_alphanumeric
from refinery.operators.graph import connected_components, page_rank
from refinery.operators.joins import join_on
from refinery.sources.inputs import read_input
from refinery.sources.scratch import materialize

# Sentinel value for an empty friend list in the source export.
NO_FRIENDS = "None"


def build_friend_edges(raw_users: DataFrame) -> DataFrame:
    """Return one undirected edge per pair of users where either lists the other, flagged ``mutual`` if both do."""
    friend_lists = strip_non_alphanumeric(
        raw_users.select("user_id", "friends"), ["user_id"]
    ).filter(_is_valid_user_id("user_id"))
    directed_edges = strip_non_alphanumeric(
        explode_list(friend_lists, "friends", ","), ["friends"]
    )
    directed_edges = directed_edges.filter(
        _is_valid_user_id("friends") & (col("user_id") != col("friends"))
    )
    is_ascending = col("user_id") < col("friends")
    return directed_edges.groupBy(
        least("user_id", "friends").alias("user_a"),
        greatest("user_id", "friends").alias("user_b"),
    ).agg((F.min(is_ascending) != F.max(is_ascending)).alias("mutual"))


def find_friend_components(raw_users: DataFrame) -> DataFrame:
    """Return each user's connected component ID (its minimum user ID) and size. Isolated users have size 1."""
    components = connected_components(
        build_friend_edges(raw_users), "user_a", "user_b"
    ).toDF("user_id", "component_id")
    # The join key is skewed: nearly all users share one component. Materialize the sizes first, because if Spark
    # switched to a broadcast join only after shuffling by component, it would no longer split the skewed partition.
    sizes = materialize(
        components.groupBy("component_id").agg(count("*").alias("component_size"))
    )
    users = strip_non_alphanumeric(raw_users.select("user_id"), ["user_id"]).filter(
        _is_valid_user_id("user_id")
    )
    isolated_users = join_on(users.distinct(), components, ["user_id"], "left_anti")
    isolated_users = isolated_users.withColumns(
        {"component_id": col("user_id"), "component_size": lit(1).cast("bigint")}
    )
    return join_on(components, sizes, ["component_id"]).unionByName(isolated_users)


def compute_user_pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the friend count and PageRank of every user with at least one edge."""
    return page_rank(edges, "user_a", "user_b", iterations, damping).toDF(
        "user_id", "num_friends", "influence"
    )


def _is_valid_user_id(column: str) -> Column:
    return is_present(column) & (col(column) != NO_FRIENDS)


def friend_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct friendship edges, flagging those that are mutual."""
    return build_friend_edges(read_input(spark, data_dir, "user_raw"))


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a connected component of the friendship graph."""
    return find_friend_components(read_input(spark, data_dir, "user_raw"))


def friend_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank centrality of each user in the friendship graph."""
    return compute_user_pagerank(friend_links(spark, data_dir))
