"""Test that models beat their baselines on holdout data and handle edge cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from cartlens.definitions import build_sql_definition
from cartlens.learning import (
    categories,
    comments,
    forecast,
    hubs,
    jobs,
    queries,
    recommendations,
)
from cartlens.learning.linear import ModelSpec, LinearModel
from cartlens.learning.satisfaction import estimate_late_delivery_effect
from cartlens.learning.themes import NO_THEME, fit_themes
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    at,
    day,
    run_reference_query,
    line,
    order,
    raw,
    make_review,
    collect_sorted_rows,
    run_sql,
    write_raw_tables,
)

CUTOFF = at("2018-06-01")


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_curve(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def split_purchases_at_cutoff(location):
    sql = f"""
        SELECT DISTINCT buyer, product_id, purchased < DATE '2018-06-01' AS is_history
        FROM ({build_sql_definition("buyer_orders")}) JOIN order_items USING (order_id)
        WHERE product_id IS NOT NULL"""
    history = defaultdict(set)
    holdout = defaultdict(set)
    for buyer, product, is_history in collect_sorted_rows(run_sql(location, sql)):
        (history if is_history else holdout)[buyer].add(product)
    return history, holdout


def test_delivery_days_model_beats_median_baseline(spark, large):
    orders = (
        run_reference_query(large, "delivered_orders")
        .to_pandas()
        .dropna(subset="delivery_days")
    )
    training = orders[(orders.purchased < CUTOFF) & (orders.delivered < CUTOFF)]
    median = training.delivery_days.median()
    result = to_pandas(queries.predict_delivery_days(spark, large))
    assert sorted(result.order_id) == sorted(
        orders[orders.purchased >= CUTOFF].order_id
    )
    assert result.predicted_days.between(0, 365).all()
    mae = (result.actual_days - result.predicted_days).abs().mean()
    assert mae < 0.95 * (result.actual_days - median).abs().mean()


def test_late_delivery_model_meets_auc_threshold(spark, large):
    result = to_pandas(queries.predict_late_delivery(spark, large))
    assert area_under_curve(result.is_late, result.late_probability) >= 0.65


def test_low_review_model_meets_auc_threshold(spark, large):
    result = to_pandas(queries.predict_low_review(spark, large))
    assert area_under_curve(result.is_low, result.low_probability) >= 0.66


@pytest.mark.parametrize(
    ("query", "needed"),
    [
        (queries.predict_delivery_days, "delivery_days"),
        (queries.predict_late_delivery, "delay_days"),
        (queries.predict_low_review, "score"),
    ],
)
def test_all_holdout_orders_are_scored_without_target_leakage(
    spark, awkward, tmp_path, query, needed
):
    holdout_sql = f"""
        SELECT order_id FROM ({build_sql_definition("delivered_orders")})
        LEFT JOIN ({build_sql_definition("order_scores")}) USING (order_id)
        WHERE purchased >= DATE '2018-06-01' AND {needed} IS NOT NULL"""
    expected = collect_sorted_rows(run_sql(awkward, holdout_sql))
    result = query(spark, awkward).toArrow()
    assert collect_sorted_rows(result, "order_id") == expected
    assert all(math.isfinite(value) and value >= 0 for value in result[2].to_pylist())

    tables = generate_edge_case_tables(seed=1)
    if needed == "score":
        for row in tables["order_reviews"]:
            if (row["order_id"],) in expected:
                row["review_score"] = "1"
    else:
        timestamp_cols = (
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
        )
        for row in tables["market_orders"]:
            if (row["order_id"],) in expected:
                row.update(dict.fromkeys(timestamp_cols, at("2019-05-05")))
    altered = query(spark, write_raw_tables(tmp_path, **tables)).toArrow()
    assert_same_table(altered.select([0, 2]), result.select([0, 2]))


def test_predictions_and_estimates_are_invariant_to_line_item_order(
    spark, awkward, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    tables["order_items"] = [
        {**row, "order_item_id": row.get("order_item_id") and -row["order_item_id"]}
        for row in tables["order_items"]
    ]
    reordered = write_raw_tables(tmp_path, **tables)
    for query in (queries.predict_delivery_days, queries.late_delivery_effect):
        assert_same_table(query(spark, reordered), query(spark, awkward))


def test_model_learns_second_seller_effect_and_delivery_times_over_a_year(
    spark, tmp_path
):
    orders, items = [], []
    for n in range(220):
        purchased_at = at("2016-01-01") if n < 200 else CUTOFF
        seller, days = ("slow", 700) if n % 2 else ("quick", 500)
        orders.append(
            order(str(n), str(purchased_at), str(purchased_at + timedelta(days)))
        )
        items += [line(str(n), seller="first"), line(str(n), position=2, seller=seller)]
    empty_tables = dict.fromkeys(
        ["customers", "sellers", "products", "geolocation"], []
    )
    source = write_raw_tables(
        tmp_path, market_orders=orders, order_items=items, **empty_tables
    )
    result = to_pandas(queries.predict_delivery_days(spark, source))
    assert len(result) == 20 and np.allclose(
        result.predicted_days, result.actual_days, rtol=0.02
    )


def test_saved_models_score_undelivered_orders(spark, small, tmp_path):
    jobs.train_delivery_models(spark, small, f"{tmp_path}/models")
    scores = jobs.score_new_orders(
        spark, small, f"{tmp_path}/models", f"{tmp_path}/scores", day("2018-09-01")
    )
    recent_sql = """
        SELECT order_id FROM market_orders WHERE order_id IS NOT NULL
        GROUP BY order_id HAVING min(order_purchase_timestamp) >= DATE '2018-09-01'"""
    assert collect_sorted_rows(scores, "order_id") == collect_sorted_rows(
        run_sql(small, recent_sql)
    )
    assert to_pandas(scores).late_probability.between(0, 1).all()


@pytest.mark.parametrize("labels", [[], [1], [0, 0, 0], [0, 1]])
@pytest.mark.parametrize("is_binary", [True, False])
def test_linear_model_predicts_label_mean_for_degenerate_training_data(
    spark, labels, is_binary
):
    schema = "label int, size double, shop string"
    training = spark.createDataFrame([(label, None, None) for label in labels], schema)
    model = LinearModel.fit(
        ModelSpec("label", is_binary, ["size"], ["shop"], ["label"]), training
    )
    scored = model.predict(
        spark.createDataFrame([(None, 3.0, "new")], schema), "expected"
    )
    assert scored.first().expected == pytest.approx(np.mean(labels or 0))


def test_sentiment_model_meets_auc_threshold(spark, large):
    result = to_pandas(queries.review_text_sentiment(spark, large))
    assert area_under_curve(result.is_negative, result.negative_probability) >= 0.85


def test_sentiment_depends_only_on_normalized_tokens(scattered):
    # These review comments are synthetic.
    train_date, test_date = "2018-05-31", "2018-06-01"
    rows = [
        make_review(f"bad{n}", "o", "1", message="péssimo item", created=train_date)
        for n in range(20)
    ]
    rows += [
        make_review(f"good{n}", "o", "5", message="ótimo item", created=train_date)
        for n in range(20)
    ]
    rows += [
        make_review("composed", "o", "5", message="péssimo", created=test_date),
        make_review("decomposed", "o", "1", message="PÉSSIMO!", created=test_date),
        make_review(
            "long", "o", "1", message="item " * 30000 + "péssimo", created=test_date
        ),
        make_review("blank", "o", "4", message="", created=test_date),
        make_review("unseen", "o", "2", message="novo", created=test_date),
        make_review("unseen", "o", "4", message="ótimo", created=test_date),
        make_review("neutral", "o", "3", message="item", created=test_date),
        make_review(None, "o", "1", message="item", created=test_date),
    ]
    result = comments.review_text_sentiment(raw(scattered, "order_reviews", rows))
    probabilities = dict(
        collect_sorted_rows(result, "review_id", "negative_probability")
    )
    assert probabilities.keys() == {"composed", "decomposed", "long", "blank", "unseen"}
    assert (
        probabilities["composed"]
        == probabilities["decomposed"]
        == probabilities["long"]
        > 0.8
    )
    assert probabilities["blank"] == probabilities["unseen"] == 0.5


def test_themes_separate_different_complaints(spark):
    # These review comments are synthetic.
    texts = {
        "2018-01-05": "the parcel came late slow courier",
        "2018-02-05": "the lid broken cracked",
    }
    rows = [
        make_review(f"{created}-{n}", "o", "1", message=text, created=created)
        for created, text in texts.items()
        for n in range(40)
    ]
    rows += [make_review(f"good{n}", "o", "5", message="the best") for n in range(80)]
    rows += [make_review("wordless", None, "2", message="...", created="2018-03-05")]
    reviews = raw(spark, "order_reviews", rows)
    orders = raw(spark, "market_orders", [])
    late, broken, no_tokens = collect_sorted_rows(
        comments.complaint_topics(reviews, orders)
    )
    assert {late[2], broken[2]} == {1, 2}
    assert "late" in late[3].split()[:5] and "broken" in broken[3].split()[:3]
    assert "the" not in late[3].split()
    assert no_tokens == (day("2018-03-31"), "N/A", NO_THEME, None, 1, 1.0)


def test_every_complaint_is_assigned_a_theme_with_large_vocabulary(spark):
    # Synthetic comments: each complaint is a single word from a 6,000-word vocabulary.
    word_expr = "translate(string(id % 6000), '0123456789', 'abcdefghij')"
    reviews = spark.range(160_000).selectExpr(
        "string(id) AS review_id",
        "string(id) AS order_id",
        "IF(id < 30000, '1', '5') AS review_score",
        f"IF(id < 30000, {word_expr}, 'good') AS review_comment_message",
        "TIMESTAMP_NTZ '2018-01-01' AS review_creation_date",
    )
    result = comments.complaint_topics(reviews, raw(spark, "market_orders", []))
    assert collect_sorted_rows(result, "theme_id", "review_count") == [(1, 30_000)]


def test_theme_count_is_inferred_from_corpus(spark):
    terms_expr = (
        "explode(transform(sequence(0, 3), n -> string(id % 12 * 4 + n))) AS term"
    )
    tokens = spark.range(600).selectExpr("id AS text", terms_expr)
    assignments = collect_sorted_rows(fit_themes(tokens, steps=3).assign(tokens))
    assert len({(text_id % 12, theme) for text_id, theme in assignments}) == 12
    assert {theme for _, theme in assignments} == set(range(1, 13))


def test_one_theme_is_associated_with_late_deliveries(spark, large):
    result = to_pandas(queries.complaint_topics(spark, large))
    shares = result.groupby(
        ["month_end_date", "delivery_status"], dropna=False
    ).share.sum()
    assert np.allclose(shares, 1)
    counts = result.pivot_table("review_count", "theme_id", "delivery_status", "sum", 0)
    theme_shares = counts / counts.sum()
    assert (
        theme_shares["delay 1-6 days"] - theme_shares["ahead of time delivery"]
    ).max() > 0.3


def test_forecast_ignores_future_data_and_outlier_week(spark):
    def make_weekly_row(category, offset, value):
        week_end = forecast.LAST_KNOWN_WEEK + timedelta(weeks=offset)
        return (week_end, "WEEKLY", category, "All", value)

    rows = [
        make_weekly_row("steady", offset, 5000.0 if offset == -12 else 100.0)
        for offset in range(-40, 1)
    ]
    rows += [
        make_weekly_row("steady", 1, 9999.0),
        make_weekly_row("gone", -80, 70.0),
        make_weekly_row("new", 2, 50.0),
    ]
    columns = ["period_end_date", "frequency", "category", "seller", "total_value"]
    result = to_pandas(
        forecast.forecast_category_sales(spark.createDataFrame(rows, columns))
    )
    assert Counter(result.category) == {"steady": 8, "gone": 8}
    assert result[result.category == "steady"].forecast_value.between(90, 110).all()
    assert (result[result.category == "gone"].forecast_value == 0).all()


def test_forecast_extrapolates_steep_linear_trend(spark):
    rows = [
        (
            forecast.LAST_KNOWN_WEEK + timedelta(weeks=n - 19),
            "WEEKLY",
            "rising",
            "All",
            100.0 * n,
        )
        for n in range(28)
    ]
    columns = ["period_end_date", "frequency", "category", "seller", "total_value"]
    result = to_pandas(
        forecast.forecast_category_sales(spark.createDataFrame(rows, columns))
    )
    assert len(result) == 8 and np.allclose(result.forecast_value, result.actual_value)


def test_category_imputation_beats_majority_class_baseline(spark, large):
    result = to_pandas(queries.impute_product_category(spark, large))
    labeled = result.dropna(subset="listed_category")
    assert result.product_id.is_unique and result.confidence.between(0, 1).all()
    assert set(result.predicted_category) <= set(labeled.listed_category)
    baseline_accuracy = labeled.listed_category.value_counts(normalize=True).max()
    assert (
        labeled.listed_category == labeled.predicted_category
    ).mean() >= 3 * baseline_accuracy


def test_category_imputation_has_no_target_leakage(spark):
    rows = [
        {
            "product_id": f"p{n}",
            "product_category_name": f"only{n}",
            "product_weight_g": 2.0**n,
        }
        for n in range(30)
    ]
    rows += [{"product_id": "unmeasured"}, {"product_category_name": "nameless"}]
    result = to_pandas(categories.impute_product_category(raw(spark, "products", rows)))
    assert len(result) == 31 and result.predicted_category.str.startswith("only").all()
    assert (result.listed_category != result.predicted_category).all()


def test_all_categories_are_predicted_across_multiple_passes(spark):
    rows = [
        {
            "product_id": f"p{n}/{k}",
            "product_category_name": f"c{n}",
            "product_weight_g": 2.0**n,
        }
        for n in range(12)
        for k in range(8)
    ]
    products = raw(spark, "products", rows)
    result = to_pandas(
        categories.impute_product_category(products, categories_per_pass=5)
    )
    assert (result.listed_category == result.predicted_category).all()
    assert result.confidence.between(0.99, 1).all()


def test_overlapping_category_predictions_are_invariant_to_pass_count(spark):
    rng = random.Random(1)
    rows = [
        {
            "product_id": f"p{n}",
            "product_category_name": f"c{n % 12}",
            "product_weight_g": rng.lognormvariate(n % 12 / 4, 0.1 + n % 12 / 5),
            "product_length_cm": rng.lognormvariate(n % 3, 1) if n % 4 else None,
        }
        for n in range(600)
    ]
    products = raw(spark, "products", [*rows, {"product_id": "tied between all"}])
    multi_pass_result = categories.impute_product_category(
        products, categories_per_pass=4
    )
    assert_same_table(multi_pass_result, categories.impute_product_category(products))


def test_predicted_category_is_null_without_labeled_examples(spark):
    products = raw(spark, "products", [{"product_id": "p", "product_weight_g": -1.0}])
    assert collect_sorted_rows(categories.impute_product_category(products)) == [
        ("p", None, None, 0.0)
    ]


def test_recommendations_beat_popularity_baseline(spark, large):
    history, holdout = split_purchases_at_cutoff(large)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    result = to_pandas(queries.recommend_products(spark, large))
    recommended = result.groupby("customer_unique_id").product_id.agg(set).to_dict()
    assert recommended.keys() == history.keys()
    assert all(len(recommended[buyer] - history[buyer]) == 10 for buyer in history)
    returning_buyers = [buyer for buyer in history if holdout[buyer] - history[buyer]]
    hits = sum(bool(holdout[buyer] & recommended[buyer]) for buyer in returning_buyers)
    baseline_hits = sum(
        bool(
            holdout[buyer].intersection(
                [p for p in best_sellers if p not in history[buyer]][:10]
            )
        )
        for buyer in returning_buyers
    )
    assert hits > baseline_hits


def test_recommendations_match_brute_force_scoring(scattered, awkward):
    history, _ = split_purchases_at_cutoff(awkward)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    pairs = [
        (buyer, product)
        for buyer, purchased in history.items()
        for product in purchased
    ]
    pairs = scattered.createDataFrame(pairs, ["customer_unique_id", "product_id"])
    groups = dict(
        collect_sorted_rows(
            recommendations.assign_buyer_groups(pairs), "customer_unique_id", "groups"
        )
    )
    expected = []
    for buyer, purchased in history.items():
        peer_groups = [
            [history[peer] for peer in history if group in groups[peer]]
            for group in set(groups[buyer]) - {recommendations.GLOBAL_GROUP}
        ]
        assert 1 <= len(peer_groups) <= recommendations.NUM_HASHES
        assert all(set.intersection(*histories) for histories in peer_groups)

        def score(product, peer_groups=peer_groups):
            counts = [
                (sum(product in items for items in histories), len(histories))
                for histories in peer_groups
            ]
            group_scores = [
                count / (group_size + 5) for count, group_size in counts if count > 1
            ]
            return max([*group_scores, buyer_counts[product] / len(history)])

        ranked = sorted(
            buyer_counts.keys() - purchased,
            key=lambda product: (-score(product), product),
        )
        expected += [
            (buyer, rank, item, score(item)) for rank, item in enumerate(ranked[:10], 1)
        ]
    assert collect_sorted_rows(
        queries.recommend_products(scattered, awkward)
    ) == sorted(expected)


def test_large_purchase_histories_avoid_pair_explosion(spark):
    """The two purchase histories share five billion product pairs."""
    shared_history = spark.range(100_000).selectExpr(
        "explode(array('one', 'other'))", "string(id)"
    )
    history = shared_history.union(
        spark.createDataFrame([("one", "extra"), ("newcomer", "extra")])
    )
    result = recommendations.recommend_products(
        history.toDF("customer_unique_id", "product_id")
    )
    assert Counter(collect_sorted_rows(result, "customer_unique_id")) == {
        ("newcomer",): 10,
        ("other",): 1,
    }


def test_no_recommendations_for_buyer_who_purchased_every_product(spark):
    history = [("all", "a"), ("all", "b"), ("some", "a"), (None, "c"), ("none", None)]
    history = spark.createDataFrame(
        history, "customer_unique_id string, product_id string"
    )
    assert collect_sorted_rows(recommendations.recommend_products(history)) == [
        ("some", 1, "b", 0.5)
    ]


@pytest.mark.parametrize("data", ["large", "small", "awkward"])
def test_hubs_are_weighted_centroids_and_points_map_to_nearest_hub(
    request, spark, data
):
    location = request.getfixturevalue(data)
    demand_sql = f"""
        SELECT zip_code_prefix, count(*) AS demand, latitude, longitude
        FROM ({build_sql_definition("customer_profiles")})
        JOIN ({build_sql_definition("zip_centroids")}) ON home_zip = zip_code_prefix
        GROUP BY ALL"""
    points = run_sql(location, demand_sql).to_pandas()
    result = to_pandas(queries.delivery_hub_clusters(spark, location)).merge(
        points, how="outer"
    )
    assert len(result) == len(points)
    coords = result[["latitude", "longitude"]].to_numpy()
    hub_coords = result[["hub_latitude", "hub_longitude"]].to_numpy()
    num_hubs = min(12, len(np.unique(coords, axis=0)))
    assert set(result.hub_id) == set(range(1, num_hubs + 1))

    sq_dist_to_hub = ((coords - hub_coords) ** 2).sum(axis=1)
    assert np.allclose(
        sq_dist_to_hub,
        ((coords[:, None] - np.unique(hub_coords, axis=0)) ** 2).sum(2).min(1),
    )
    for indices in result.groupby("hub_id").indices.values():
        centroid = np.average(coords[indices], axis=0, weights=result.demand[indices])
        assert all(
            math.dist(centroid, hub_coord) <= 0.05 for hub_coord in hub_coords[indices]
        )
    sq_dist_to_mean = (
        (coords - np.average(coords, axis=0, weights=result.demand)) ** 2
    ).sum(axis=1)
    assert sq_dist_to_hub @ result.demand <= sq_dist_to_mean @ result.demand / 5


def test_small_input_gets_one_hub_per_distinct_location(spark):
    rows = [
        ("a", 3, 0.1, 0.1),
        ("b", 7, 0.1, 0.1),
        ("c", 1, 0.101, 0.1),
        ("d", 900, 9.0, 9.0),
    ]
    points = spark.createDataFrame(
        rows, ["zip_code_prefix", "demand", "latitude", "longitude"]
    )
    assignments = collect_sorted_rows(
        hubs.delivery_hub_clusters(points), "zip_code_prefix", "hub_id"
    )
    assert assignments == [("a", 1), ("b", 1), ("c", 2), ("d", 3)]


def test_adjusted_estimate_controls_for_seller_confounding(spark):
    """Late delivery lowers the score by 1, but the often-late seller also scores 2 points lower."""
    orders, reviews = [], []
    for seller, base_score, late_orders in [("careful", 5, 2), ("careless", 3, 16)]:
        for n in range(20):
            is_late = n < late_orders
            order_id = f"{seller}{n}"
            delivered = at("2018-01-20" if is_late else "2018-01-10")
            orders.append(
                (order_id, seller, "toys", "2018-01", 10.0, delivered, at("2018-01-15"))
            )
            reviews.append(make_review(order_id, order_id, str(base_score - is_late)))
    schema = (
        "order_id string, seller_id string, product_category_name string, purchase_month string, "
        "distance_km double, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz"
    )
    effects = estimate_late_delivery_effect(
        spark.createDataFrame(orders, schema), raw(spark, "order_reviews", reviews)
    )
    result = to_pandas(effects).set_index("estimate")
    assert result.points_lost["adjusted"] == pytest.approx(1)
    assert result.points_lost["unadjusted"] == pytest.approx(102 / 22 - 40 / 18)
    assert list(result.order_count) == [40, 40] and list(result.late_orders) == [18, 18]


def test_late_deliveries_lower_review_scores(spark, large):
    result = to_pandas(queries.late_delivery_effect(spark, large)).set_index("estimate")
    assert 0 < result.lower_95["adjusted"] < result.upper_95["adjusted"] < 4
