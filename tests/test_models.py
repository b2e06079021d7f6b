"""Tests that the models beat simple baselines on held-out data, without data leakage."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionflow.functions.clock import local_day
from regionflow.models import emerging_routes, forecast, job_profiles, salaries
from regionflow.models.salaries import PayModel
from regionflow.models.sectors import SectorModel
from regionflow.queries import sql_for
from regionflow.queries.defaults import FORECAST_FROM, TEST_ADS_FROM, TEST_ROUTES_FROM
from regionflow.sources.tables import Tables
from tests.support import create_input_df, get_physical_plan, records, rows

# With fewer held-out rows than this, a baseline comparison is dominated by noise.
MIN_COMPARISON_SAMPLES = 200


def get_first_sightings(data) -> dict[str, dict]:
    """Return each ad's earliest record by URL, with the train/test ``split`` to use if labelled."""
    postings = records(data.sql(sql_for("dated_postings")))
    postings.sort(key=lambda row: (row["fetched_at"], row["sighting_id"]), reverse=True)
    return {
        row["url"]: {
            **row,
            "split": "train" if row["fetched_at"] < TEST_ADS_FROM else "test",
        }
        for row in postings
        if row["url"]
    }


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def most_common_value(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value))


@pytest.mark.query("gravity_model")
def test_gravity_model_matches_least_squares_fit(spark, data, query):
    result = rows(query.result)
    openings = dict(rows(data.sql(sql_for("town_openings"))))
    is_valid = "population > 0 AND isfinite(map_x) AND isfinite(map_y)"
    towns = rows(
        data.sql(
            f"SELECT town_id, population, map_x, map_y FROM towns WHERE {is_valid}"
        )
    )
    population = {town: size for town, size, *_ in towns}
    coords = {town: xy for town, _, *xy in towns}
    links = [
        link
        for link in rows(data.sql(sql_for("town_links")))
        if {*link[:2]} <= coords.keys()
    ]
    assert [row[:3] for row in result] == links
    if not links:
        return

    km = np.array(
        [math.dist(coords[origin], coords[dest]) for origin, dest, _ in links]
    )
    sizes = [
        (math.e, population[origin], population[dest]) for origin, dest, _ in links
    ]
    supply = [1 + openings[dest] for _, dest, _ in links]
    features = np.log(np.column_stack([sizes, 1 + km, supply]))
    migrants = np.array(links)[:, 2]
    coefficients = np.linalg.lstsq(features, np.log(migrants))[0]
    expected = np.exp(features @ coefficients)
    actual = np.array([row[3:] for row in result])
    np.testing.assert_allclose(
        actual, np.column_stack([km, expected, migrants / expected]), 1e-7
    )
    [saved_coefficients] = rows(spark.read.parquet(f"{query.out_dir}/coefficients"))
    np.testing.assert_allclose(saved_coefficients, coefficients, 1e-6)


@pytest.mark.query("sector_classifier")
def test_sector_classifier_matches_or_beats_lookup_baseline(spark, data, query):
    result = records(query.result)
    ads = {url: ad for url, ad in get_first_sightings(data).items() if ad["title"]}
    assert sorted(row["url"] for row in result) == sorted(ads)
    for row in result:
        ad = ads[row["url"]]
        has_label = ad["category"] not in (None, "", "Other")
        expected = (ad["split"], ad["category"]) if has_label else ("unlabelled", None)
        assert (row["split"], row["label"]) == expected
        row["title"] = ad["title"].lower()

    train, test = (
        [row for row in result if row["split"] == split] for split in ("train", "test")
    )
    labels = [row["label"] for row in train]
    assert {row["predicted"] for row in result} <= set(labels)
    title_predictions = group_by_key(
        (row["title"].strip(" "), row["predicted"]) for row in result
    )
    assert all(len(set(predictions)) == 1 for predictions in title_predictions.values())
    if len(test) < MIN_COMPARISON_SAMPLES:
        return

    title_labels = group_by_key((row["title"], row["label"]) for row in train)
    fallback = [most_common_value(labels)]
    baseline = np.mean(
        [
            most_common_value(title_labels.get(row["title"], fallback)) == row["label"]
            for row in test
        ]
    )
    accuracy = np.mean([row["predicted"] == row["label"] for row in test])
    assert accuracy >= baseline
    metrics = spark.read.parquet(f"{query.out_dir}/accuracy")
    assert rows(metrics) == [(len(test), pytest.approx(accuracy))]

    new_ads = create_input_df(spark, "job_postings", [ads[row["url"]] for row in test])
    rescored = SectorModel.load(spark, f"{query.out_dir}/model").predict(new_ads)
    assert dict(rows(rescored.select("url", "predicted"))) == {
        row["url"]: row["predicted"] for row in test
    }


@pytest.mark.query("salary_imputation")
def test_pay_model_beats_sector_median_baseline(spark, data, query):
    result = records(query.result)
    ads = get_first_sightings(data)
    assert sorted((row["url"], row["split"], row["pay"]) for row in result) == sorted(
        (url, ad["split"] if ad["pay"] else "unpriced", ad["pay"])
        for url, ad in ads.items()
    )
    assert all(0 < row["predicted_pay"] < math.inf for row in result)

    train, test = (
        [row for row in result if row["split"] == split] for split in ("train", "test")
    )
    if len(test) < MIN_COMPARISON_SAMPLES:
        return
    sector_pay = group_by_key(
        (ads[row["url"]]["category"], row["pay"]) for row in train
    )
    sector_pay[None] = [row["pay"] for row in train]
    medians = [
        statistics.median(sector_pay.get(ads[row["url"]]["category"], sector_pay[None]))
        for row in test
    ]
    actual = np.log([row["pay"] for row in test])
    log_mae = np.abs(np.log([row["predicted_pay"] for row in test]) - actual).mean()
    assert log_mae < np.abs(np.log(medians) - actual).mean()
    metrics = spark.read.parquet(f"{query.out_dir}/error")
    assert rows(metrics) == [(len(test), pytest.approx(log_mae))]

    new_ads = create_input_df(spark, "job_postings", [ads[row["url"]] for row in test])
    rescored = PayModel.load(spark, f"{query.out_dir}/model").predict(new_ads)
    assert dict(rows(rescored.select("url", "predicted_pay"))) == pytest.approx(
        {row["url"]: row["predicted_pay"] for row in test}
    )


def test_pay_model_handles_high_cardinality_sectors(spark, out_dir):
    # Log pay is 0.1 above the sector mean for senior ads and 0.1 below it for junior ads.
    ads = spark.range(6000).selectExpr(
        "if(id % 2 = 0, 'senior', 'junior') AS title",
        "string(id DIV 2) AS category",
        "'A' AS state",
        "exp(10 + (id DIV 2) % 7 / 3 + if(id % 2 = 0, 0.1, -0.1)) AS pay",
    )
    scored = PayModel.fit(ads, out_dir).predict(ads)
    assert scored.selectExpr("max(abs(ln(predicted_pay / pay)))").first()[0] < 0.02


def test_pay_model_fit_never_broadcasts_training_data(spark, out_dir, monkeypatch):
    plans = []
    original_materialize = salaries.materialize

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(salaries, "materialize", capture_plan)
    ads = spark.range(100).selectExpr(
        "'cook ' || id AS title",
        "'Food' AS category",
        "'A' AS state",
        "100D + id AS pay",
    )
    PayModel.fit(ads, out_dir)
    joins = [line for plan in plans for line in plan.splitlines() if "Join [" in line]
    assert len(joins) >= 2 * salaries.FITTING_STEPS
    for join in joins:
        assert "Broadcast" not in join or ("term#" in join and "BuildRight" in join)


@pytest.mark.parametrize("pays", [[100.0], [1.0, 1e9]])
def test_pay_model_fits_minimal_training_data(spark, out_dir, pays):
    ads = create_input_df(spark, "job_postings", [{"salary_min": pay} for pay in pays])
    model = PayModel.fit(ads.withColumnRenamed("salary_min", "pay"), out_dir)
    unseen = create_input_df(
        spark, "job_postings", [{"title": "Cook", "category": "Food", "state": "A"}]
    )
    assert model.predict(unseen).first().predicted_pay == pytest.approx(pays[0])


@pytest.mark.query("town_job_profiles")
def test_locations_are_assigned_to_nearest_centroid(spark, data, query):
    result = records(query.result)
    postings = [
        row
        for row in data.records("job_postings")
        if row["location"] and row["category"]
    ]
    sectors = sorted({row["category"] for row in postings})
    ads = group_by_key((row["location"], row["category"]) for row in postings)
    eligible = sorted(
        (location, len(group)) for location, group in ads.items() if len(group) >= 10
    )
    assert sorted((row["location"], row["postings"]) for row in result) == eligible
    if not result:
        return

    counts = np.array(
        [[ads[row["location"]].count(name) for name in sectors] for row in result]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    clusters = np.array([row["cluster"] for row in result])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), clusters]
    np.testing.assert_allclose(
        [row["distance"] for row in result], assigned_distances, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    saved_centroids = np.zeros_like(centroids)
    for cluster, sector, share in rows(spark.read.parquet(f"{query.out_dir}/centres")):
        saved_centroids[cluster, sectors.index(sector)] = share
    np.testing.assert_allclose(saved_centroids, centroids, atol=1e-9)


def test_clustering_handles_high_cardinality_sectors(spark, out_dir):
    # Each of 200 locations has 60 postings in one of five main sectors, and 60 sectors of its own.
    sector_expr = "if(id < 12000, 'main ' || id % 5, 'own ' || id) AS category"
    postings = spark.range(24_000).selectExpr(
        "string(id % 200) AS location", sector_expr
    )
    result = records(job_profiles.cluster_locations(postings, out_dir))
    assert len({(int(row["location"]) % 5, row["cluster"]) for row in result}) == 5
    expected = math.sqrt(60 * (1 - 1 / 40)) / 120
    assert [row["distance"] for row in result] == pytest.approx([expected] * 200)


def test_few_distinct_profiles_get_one_cluster_each(spark, out_dir):
    sectors = {"a": "XX" * 5, "b": "XY" * 5, "c": "XY" * 10}
    postings = [
        {"location": town, "category": sector}
        for town in sectors
        for sector in sectors[town]
    ]
    result = job_profiles.cluster_locations(
        create_input_df(spark, "job_postings", postings), out_dir
    )
    assert rows(result) == [("a", 10, 1, 0.0), ("b", 10, 0, 0.0), ("c", 20, 0, 0.0)]


@pytest.mark.query("openings_forecast")
def test_forecast_beats_seasonal_naive_baseline(data, query):
    result = rows(query.result)
    postings = records(data.sql(sql_for("dated_postings")))
    openings = Counter(
        (row["state"], row["day"]) for row in postings if row["title"] is not None
    )
    states = {state for state, day in openings if day < FORECAST_FROM} - {None}
    days = [FORECAST_FROM + timedelta(offset) for offset in range(7)]
    assert [row[:4] for row in result] == [
        (state, day, openings[state, day], openings[state, day - timedelta(7)])
        for state in sorted(states)
        for day in days
    ]
    actual, last_week, predicted = (
        np.array([row[2:] for row in result]).reshape(-1, 3).T
    )
    assert np.all(np.isfinite(predicted) & (predicted >= 0))
    if actual.sum() >= 1000:
        assert np.abs(predicted - actual).sum() < np.abs(last_week - actual).sum()


def test_forecast_reproduces_weekly_pattern_despite_outlier(spark):
    start = datetime.combine(FORECAST_FROM, time(6))
    patterns = {"steady": [3, 3, 3, 3, 3, 3, 3], "peaked": [0, 0, 40, 0, 1, 0, 0]}
    postings = [
        {"state": state, "title": "", "fetched_at": start + timedelta(offset)}
        for state, pattern in patterns.items()
        for offset in range(-28, 7)
        for _ in range(pattern[offset % 7])
    ]
    with_outlier = create_input_df(spark, "job_postings", postings + postings[:1] * 500)
    result = records(forecast.forecast_openings(with_outlier, FORECAST_FROM))
    assert len(result) == 14 and all(row["forecast"] == row["actual"] for row in result)


def test_forecast_uses_oldest_day_of_long_history(spark):
    start = datetime.combine(FORECAST_FROM, time(6))
    days = [start - timedelta(lag) for lag in range(1, 73)]
    postings = [{"state": "A", "title": "", "fetched_at": day} for day in days]
    baseline, perturbed = (
        [row[-1] for row in rows(forecast.forecast_openings(df, FORECAST_FROM))]
        for df in (
            create_input_df(spark, "job_postings", postings + postings[-1:] * n)
            for n in (0, 5)
        )
    )
    assert baseline == [1.0] * 7 != perturbed


def test_forecast_does_not_leak_future_data(spark, sample):
    postings = Tables(spark, sample.path)["job_postings"]
    history = postings.where(local_day("fetched_at") < F.lit(FORECAST_FROM))
    with_future, without_future = (
        rows(forecast.forecast_openings(df, FORECAST_FROM))
        for df in (postings, history)
    )
    assert [row[-1] for row in with_future] == pytest.approx(
        [row[-1] for row in without_future]
    )


@pytest.mark.query("emerging_route_prediction")
def test_route_predictions_beat_popularity_baseline(data, query):
    result = rows(query.result)
    routes_sql = f"""
        SELECT origin_town_id, dest_town_id, min(received_on) FROM ({sql_for("work_records")})
        WHERE persons > 0 AND origin_town_id <> dest_town_id GROUP BY ALL
    """
    routes = rows(data.sql(routes_sql))
    train = group_by_key(
        (origin, dest)
        for origin, dest, first_seen in routes
        if first_seen < TEST_ROUTES_FROM
    )
    test = {
        (origin, dest)
        for origin, dest, first_seen in routes
        if first_seen >= TEST_ROUTES_FROM
    }
    in_degree = Counter(dest for known_dests in train.values() for dest in known_dests)
    by_popularity = sorted(in_degree, key=lambda dest: (-in_degree[dest], dest))

    predictions = group_by_key(
        (origin, (rank, dest)) for origin, rank, dest, _ in result
    )
    assert predictions.keys() <= train.keys()
    baseline_hits = 0
    for origin, known_dests in train.items():
        candidates = [
            dest for dest in by_popularity if dest != origin and dest not in known_dests
        ]
        destinations = {dest for _, dest in predictions[origin]}
        assert destinations <= set(candidates) and len(destinations) == len(
            candidates[:5]
        )
        assert [rank - 1 for rank, _ in predictions[origin]] == list(
            range(len(destinations))
        )
        baseline_hits += sum((origin, dest) in test for dest in candidates[:5])
    assert all(hit == ((origin, dest) in test) for origin, _, dest, hit in result)
    assert (
        len(test) < MIN_COMPARISON_SAMPLES
        or sum(hit for *_, hit in result) > baseline_hits
    )


def test_route_predictions_do_not_leak_future_data(spark, awkward):
    tables = Tables(spark, awkward.path)
    moves = tables["migration_records"]
    with_future, without_future = (
        emerging_routes.predict_new_routes(df, tables["towns"], TEST_ROUTES_FROM).drop(
            "hit"
        )
        for df in (moves, moves.where(F.col("received_on") < TEST_ROUTES_FROM))
    )
    assert rows(with_future) == rows(without_future)
