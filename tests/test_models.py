"""Check that models beat their baselines on held-out data, avoid data leakage and handle edge-case input."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, size

from refinery.models.categories import category_from_text, suggest_categories
from refinery.models.evaluation import compute_rmse
from refinery.models.ratings import rating_prediction
from refinery.models.recommendations import (
    select_top_candidates,
    business_recommendations,
    score_candidates,
)
from refinery.models.text_stars import predict_from_words, review_stars_from_text
from refinery.models.topics import find_topics, review_topics
from refinery.plans.cleaning_sql import BUSINESS_CLEAN, REVIEW_CLEAN
from refinery.plans.text_sql import REVIEW_TEXT_TOKENS
from refinery.sources.tables import Table
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
)

RATED_REVIEWS_SQL = f"FROM ({REVIEW_CLEAN}) WHERE stars BETWEEN 1 AND 5"
STAR_MODELS = [
    pytest.param(rating_prediction, 0.93, id="from ids"),
    pytest.param(review_stars_from_text, 0.85, id="from text"),
]


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


@pytest.mark.parametrize(("job", "max_error_ratio"), STAR_MODELS)
def test_predicts_stars_for_every_held_out_review(
    spark, data_dir, tmp_path, job, max_error_ratio
):
    predictions_df = job(spark, data_dir, tmp_path)
    held_out_sql = f"SELECT review_id, user_id, business_id, stars {RATED_REVIEWS_SQL} AND review_date >= '2023-01-01'"
    assert_matches_sql(predictions_df.drop("predicted_stars"), data_dir, held_out_sql)
    rating_pairs = collect_rows(predictions_df.select("stars", "predicted_stars"))
    assert all(1 <= predicted <= 5 for _, predicted in rating_pairs)

    [(num_training_rows, mean)] = fetch_sql_rows(
        data_dir,
        f"SELECT count(*), avg(stars) {RATED_REVIEWS_SQL} AND review_date < '2023-01-01'",
    )
    if num_training_rows >= 2000:
        rmse = math.sqrt(
            fmean((actual - predicted) ** 2 for actual, predicted in rating_pairs)
        )
        baseline_rmse = math.sqrt(
            fmean((actual - mean) ** 2 for actual, _ in rating_pairs)
        )
        assert rmse <= max_error_ratio * baseline_rmse
        assert_rows_equal(
            Table(spark, tmp_path / f"{job.__name__}_error").read(),
            [(len(rating_pairs), rmse, baseline_rmse)],
        )


@pytest.mark.parametrize("job", [rating_prediction, review_stars_from_text])
def test_held_out_stars_do_not_influence_predictions(spark, awkward_dir, tmp_path, job):
    tables = generate_edge_case_tables()
    tables["review_raw"] = [
        (
            row | {"stars": 6 - row["stars"]}
            if (row["date"] or "") >= "2023" and 1 <= (row["stars"] or 0) <= 5
            else row
        )
        for row in tables["review_raw"]
    ]
    assert_rows_equal(
        job(spark, write_tables(tmp_path, tables)).drop("stars"),
        job(spark, awkward_dir).drop("stars"),
    )


def test_recommendations_exclude_visited_and_beat_popularity_baseline(
    spark, data_dir, tmp_path
):
    pairs_sql = f"SELECT user_id, business_id FROM ({REVIEW_CLEAN}) WHERE user_id <> '' AND business_id <> ''"
    train_visits = group_by_key(
        fetch_sql_rows(data_dir, f"{pairs_sql} AND review_date < '2023-01-01'")
    )
    held_out_visits = group_by_key(
        fetch_sql_rows(data_dir, f"{pairs_sql} AND review_date >= '2023-01-01'")
    )
    popularity = Counter(
        business for businesses in train_visits.values() for business in businesses
    )
    popularity_ranking = sorted(
        popularity, key=lambda business: (-popularity[business], business)
    )

    rows = collect_rows(business_recommendations(spark, data_dir, tmp_path))
    recommendations = group_by_key((user, business) for user, _, business in rows)
    ranks = group_by_key(row[:2] for row in rows)
    assert recommendations.keys() <= train_visits.keys() and len(rows) == sum(
        map(len, recommendations.values())
    )
    hits = Counter()
    for user, visited in train_visits.items():
        popular = [
            business for business in popularity_ranking if business not in visited
        ][:10]
        assert ranks.get(user, set()) == set(range(1, len(popular) + 1))
        assert recommendations.get(user, set()) <= popularity.keys() - visited
        if new_visits := held_out_visits.get(user, set()) - visited:
            model_hits = new_visits & recommendations.get(user, set())
            hits.update(
                users=1, model=bool(model_hits), popular=bool(new_visits & set(popular))
            )

    if hits["users"] >= 200:
        assert hits["model"] > hits["popular"]
        expected_metrics = (
            hits["users"],
            hits["model"] / hits["users"],
            hits["popular"] / hits["users"],
        )
        assert_rows_equal(
            Table(spark, tmp_path / "business_recommendation_hits").read(),
            [expected_metrics],
        )


def test_candidate_pruning_matches_exhaustive_scoring(spark):
    rng = random.Random(4)
    states = {f"b{n}": rng.choice(["A", "A", "B", "C", None]) for n in range(120)}
    visits = {
        (f"u{n}", business)
        for n in range(40)
        for business in rng.sample(list(states), rng.randint(1, 30))
    }
    visits |= {("been everywhere", business) for business in list(states)[3:]}
    popularity = Counter(business for _, business in visits)
    state_visits = Counter(states[business] for _, business in visits)
    expected = []
    for user, visited in group_by_key(visits).items():
        user_state_visits = Counter(
            states[business] for business in visited if states[business]
        )
        scores = {
            business: count
            * (
                user_state_visits[states[business]] / state_visits[states[business]]
                + 3 / len(visits)
            )
            for business, count in popularity.items()
            if business not in visited
        }
        top_candidates = sorted(
            (-score, business) for business, score in scores.items()
        )[:10]
        expected += [
            (user, rank, business)
            for rank, (_, business) in enumerate(top_candidates, start=1)
        ]

    candidates_df = score_candidates(
        spark.createDataFrame(sorted(visits), "user_id string, business_id string"),
        spark.createDataFrame(list(states.items()), "business_id string, state string"),
        size=10,
    )
    assert_rows_equal(select_top_candidates(candidates_df, "score", 10), expected)


def test_suggested_categories_come_from_other_businesses_and_beat_baseline(
    spark, data_dir, tmp_path
):
    labels_sql = f"SELECT business_id, categories FROM ({BUSINESS_CLEAN}) WHERE business_id <> '' AND categories <> ''"
    labels = group_by_key(fetch_sql_rows(data_dir, labels_sql))
    reviewed_businesses = fetch_sql_rows(
        data_dir,
        f"SELECT DISTINCT business_id FROM ({REVIEW_CLEAN}) WHERE business_id <> ''",
    )

    result_df = category_from_text(spark, data_dir, tmp_path)
    assert_rows_equal(
        result_df.drop("suggested_category"),
        [(business, business in labels) for (business,) in reviewed_businesses],
    )
    suggestions = dict(collect_rows(result_df.drop("is_labelled")))
    for business, category in suggestions.items():
        assert any(
            category in other_labels
            for other_business, other_labels in labels.items()
            if other_business != business
        )

    evaluated_ids = suggestions.keys() & labels.keys()
    if len(evaluated_ids) >= 200:
        misses = sum(
            suggestions[business] not in labels[business] for business in evaluated_ids
        )
        baseline_misses = len(evaluated_ids) - max(
            Counter(
                label for business in evaluated_ids for label in labels[business]
            ).values()
        )
        assert misses <= baseline_misses / 2
        expected_metrics = (
            len(evaluated_ids),
            misses / len(evaluated_ids),
            baseline_misses / len(evaluated_ids),
        )
        assert_rows_equal(
            Table(spark, tmp_path / "category_from_text_misses").read(),
            [expected_metrics],
        )


def test_own_label_does_not_leak_into_suggested_category(spark):
    business_ids = [f"b{n}" for n in range(12)]
    term_counts = [(business_id, "tea", 3) for business_id in business_ids]
    counts_df = spark.createDataFrame(
        term_counts, "business_id string, term string, tf long"
    )
    labels_df = spark.createDataFrame(
        [("b0", "Tea")], "business_id string, label string"
    )
    expected = [("b0", True, None)] + [
        (business_id, False, "Tea") for business_id in business_ids[1:]
    ]
    assert_rows_equal(
        suggest_categories(counts_df.select("business_id"), counts_df, labels_df),
        expected,
    )


def test_text_model_learns_signal_from_rare_words(spark):
    rng = random.Random(6)
    common_words = [f"common{n}" for n in range(1500)]
    stars_by_word = {f"rare{n}": rng.choice([1.0, 5.0]) for n in range(4000)}

    def make_reviews(reviews_per_word):
        rows = [
            ([word] * 3 + rng.sample(common_words, 6), stars_by_word[word])
            for word in stars_by_word
            for _ in range(reviews_per_word)
        ]
        return spark.createDataFrame(rows, "text array<string>, stars double")

    predictions_df = predict_from_words(make_reviews(4), make_reviews(1))
    [(_, rmse, baseline_rmse)] = collect_rows(compute_rmse(predictions_df, 3.0))
    assert rmse < 0.5 * baseline_rmse


def test_topic_shares_sum_to_one_for_every_business_with_tokens(spark, data_dir):
    topics_by_business = review_topics(spark, data_dir).groupBy("business_id")
    tokens_sql = f"SELECT business_id, unnest(text) AS word FROM ({REVIEW_TEXT_TOKENS})"
    expected = fetch_sql_rows(
        data_dir,
        f"SELECT DISTINCT business_id FROM ({tokens_sql}) WHERE business_id <> '' AND word <> ''",
    )
    is_non_uniform = F.max("share") > F.min("share")
    assert_rows_equal(
        topics_by_business.agg(
            F.count("*"), F.sum("share"), F.min(size("top_terms")) > 0, is_non_uniform
        ),
        [(business, 10, 1.0, True, True) for (business,) in expected],
    )


def test_recovers_synthetic_topics(spark):
    rng = random.Random(5)
    categories = ["bake", "dent", "auto", "hair", "wine"]
    counts = [
        (f"{category}{index}", category + letter, rng.randint(1, 9))
        for category in categories
        for index in range(40)
        for letter in rng.sample("abcdefghijklmno", 10)
    ]
    topics_df = find_topics(
        spark.createDataFrame(counts, "business_id string, term string, tf long"),
        terms_per_topic=5,
    )
    dominant_topics = collect_rows(
        topics_df.groupBy("business_id").agg(max_by("top_terms", "share"))
    )
    assert len(dominant_topics) == 200
    assert (
        fmean(
            term[:4] == business[:4]
            for business, terms in dominant_topics
            for term in terms
        )
        >= 0.9
    )
