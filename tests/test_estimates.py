"""Tests for iterative, approximate and ML queries against brute-force results or held-out data."""

import datetime as dt
import math
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tabloom.models import anomaly, foods, forecast, indoor_label
from tabloom.plans.readings import parse_valid_readings
from tabloom.queries import models, readings
from tabloom.queries.defaults import TRAINING_END, read_valid_readings
from tabloom.session import create_literal_df
from tabloom.sources.landing import DELIVERY_SCHEMA, READING_CELLS_SCHEMA, read_landed
from tests.support import plain
from tests.support.checks import assert_same_rows, rows_of
from tests.support.results import run


def group_by_key(rows):
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def assert_near_rank(estimate, values, quantile, relative_error):
    values = np.array(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


def root_mean_square(errors):
    return math.sqrt(np.mean(np.square(errors)))


@cache
def result_of(query, spark, data):
    return run(query, spark, data).toArrow()


def extract_food_nutrients(data):
    """Map each food with fat, carb and protein values to ``(grams, calories, received date)``."""
    nutrients_by_food = {}
    for file in data.rows("nutrition_files"):
        for food_no, fields in enumerate(plain.parse_food_file(file["body"]) or [], 1):
            names = ("total-fat", "carb", "protein", "calories_total")
            *grams, calories = (plain.number(dict(fields).get(name)) for name in names)
            if None not in grams:
                nutrients_by_food[file["file_id"], food_no] = (
                    grams,
                    calories,
                    file["received_at"].date(),
                )
    return nutrients_by_food


def test_sigma_clip_readings(spark, data):
    temps_by_room = group_by_key(
        data.readings("SELECT room_id, temp FROM indoor WHERE room_id IS NOT NULL")
    )
    expected = [
        (*room, *plain.sigma_clip(temps)) for room, temps in temps_by_room.items()
    ]
    assert_same_rows(run(readings.sigma_clip_readings, spark, data), expected)


def test_room_adjusted_daily_mean(spark, data):
    rows = data.readings("SELECT room_id, day, temp FROM indoor")
    expected = plain.fit_day_effects([row for row in rows if None not in row])
    assert_same_rows(
        run(readings.room_adjusted_daily_mean, spark, data), expected, tolerance=1e-8
    )


def test_approx_percentile_trim(spark, data):
    temps = [temp for (temp,) in data.readings("SELECT temp FROM indoor")]
    ((count, low, high, retained_count),) = rows_of(
        run(readings.approx_percentile_trim, spark, data)
    )
    assert (count, retained_count) == (
        len(temps),
        sum(low <= temp <= high for temp in temps),
    )
    if temps:
        assert_near_rank(low, temps, 0.05, 0.001)
        assert_near_rank(high, temps, 0.95, 0.001)
    else:
        assert (low, high) == (None, None)


def test_approx_monthly_percentiles(spark, data):
    rows = data.readings(
        "SELECT room_id, date_trunc('month', day)::DATE, temp FROM indoor"
    )
    monthly_temps = group_by_key(row for row in rows if None not in row)
    actual = rows_of(run(readings.approx_monthly_percentiles, spark, data))
    expected_counts = [(*key, len(temps)) for key, temps in monthly_temps.items()]
    assert_same_rows([row[:3] for row in actual], expected_counts)
    for room, month, _, *estimates in actual:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95)):
            assert_near_rank(estimate, monthly_temps[room, month], quantile, 0.01)


def test_approx_daily_distinct(spark, data):
    expected = data.readings(
        "SELECT day, count(*), count(DISTINCT id), count(DISTINCT room_id)"
        " FROM good WHERE day IS NOT NULL GROUP BY day ORDER BY day"
    )
    actual = sorted(rows_of(run(readings.approx_daily_distinct, spark, data)))
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:2] == expected_row[:2]
        assert row[2:] == pytest.approx(expected_row[2:], rel=0.05)


def test_classifier_scores_all_rows_outside_training_set(spark, data):
    expected = data.readings(
        "SELECT id, room_id, noted_at, temp, label FROM good"
        " WHERE day IS NOT NULL AND temp IS NOT NULL"
        f" AND (label IN ('in', 'out') AND day < '{TRAINING_END}') IS NOT TRUE"
    )
    actual = rows_of(result_of(models.indoor_label_classifier, spark, data))
    assert_same_rows([row[:5] for row in actual], expected)
    assert all(
        0 <= p <= 1 and predicted == ("in" if p >= 0.5 else "out")
        for *_, p, predicted in actual
    )


def test_classifier_has_high_recall_on_held_out_rows(spark, typical):
    predictions = result_of(models.indoor_label_classifier, spark, typical).to_pandas()
    for label in ("in", "out"):
        assert (
            predictions[predictions.label == label].predicted == label
        ).mean() >= 0.9


def test_classifier_has_no_label_leakage(spark, typical):
    raw_df = read_landed(spark, typical.path, "sensor_readings")
    in_march = col("noted_date").rlike("-0?3-2024")
    relabelled_df = raw_df.withColumn(
        "out_in", when(in_march, "in").otherwise(col("out_in"))
    )
    columns = ["id", "room_id", "noted_at", "temp", "p_indoor"]
    actual = indoor_label.predict_indoor(
        parse_valid_readings(relabelled_df), TRAINING_END
    ).select(columns)
    baseline = result_of(models.indoor_label_classifier, spark, typical).select(columns)
    assert_same_rows(actual, baseline, tolerance=1e-6)


def test_forecast_covers_all_held_out_days_with_history(spark, data):
    expected = data.readings(
        "SELECT room_id, day, avg(temp),"
        " lag(avg(temp)) OVER (PARTITION BY room_id ORDER BY day) AS previous"
        " FROM indoor WHERE room_id IS NOT NULL AND day IS NOT NULL GROUP BY room_id, day"
        f" QUALIFY previous IS NOT NULL AND day >= '{TRAINING_END}'"
    )
    actual = rows_of(result_of(models.room_temperature_forecast, spark, data))
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(math.isfinite(row[4]) for row in actual)


def test_forecast_beats_naive_baseline(spark, typical):
    predictions = result_of(
        models.room_temperature_forecast, spark, typical
    ).to_pandas()
    rmse = root_mean_square(predictions.forecast_temp - predictions.actual_temp)
    assert rmse < root_mean_square(predictions.previous_temp - predictions.actual_temp)


def test_forecast_has_no_lookahead_leakage(spark, typical):
    cutoff = dt.date(2024, 3, 15)
    shifted_temp = when(col("day") >= lit(cutoff), col("temp") + 9).otherwise(
        col("temp")
    )
    shifted_df = read_valid_readings(spark, typical.path).withColumn(
        "temp", shifted_temp
    )
    actual = rows_of(forecast.forecast_room_means(shifted_df, TRAINING_END))
    baseline = rows_of(result_of(models.room_temperature_forecast, spark, typical))

    def get_forecasts_through_cutoff(rows):
        return [
            (room, date, predicted)
            for room, date, *_, predicted in rows
            if date <= cutoff
        ]

    assert_same_rows(
        get_forecasts_through_cutoff(actual), get_forecasts_through_cutoff(baseline)
    )


def test_models_fall_back_on_empty_training_set(spark):
    rows = [
        ("1", "A", "01-03-2024 10:00", "20", "in"),
        ("2", "A", "05-03-2024 10:00", "22", "in"),
    ]
    held_out_df = parse_valid_readings(
        create_literal_df(spark, rows, READING_CELLS_SCHEMA)
    )
    predictions_df = indoor_label.predict_indoor(held_out_df, TRAINING_END).select(
        "p_indoor", "predicted"
    )
    assert rows_of(predictions_df) == [(0.5, "in")] * 2
    assert rows_of(forecast.forecast_room_means(held_out_df, TRAINING_END))[0][2:] == (
        22.0,
        20.0,
        20.0,
    )


def test_anomaly_model_scores_all_complete_readings(spark, data):
    labelled_rows = data.readings(
        "SELECT id, room_id, label, noted_at, temp FROM good WHERE label IN ('in', 'out')"
    )
    actual = rows_of(run(models.reading_anomaly_model, spark, data))
    assert_same_rows(
        [row[:5] for row in actual],
        [row for row in labelled_rows if None not in row[1:]],
    )
    assert all(math.isfinite(score) for *_, score, _ in actual)
    assert sum(faulty for *_, faulty in actual) <= 0.02 * len(actual)


def test_anomaly_model_detects_injected_faults_within_global_range(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = []
    fault_ids = set()
    for i in range(3000):
        room, base_temp = [("cold store", 4), ("office", 21), ("boiler", 35)][i % 3]
        timestamp = dt.datetime(2023, 10, 1) + dt.timedelta(minutes=83 * i)
        daily_cycle = 4 * math.sin(math.tau * timestamp.hour / 24)
        temp = base_temp + daily_cycle - i / 500 + rng.normal(0, 0.3)
        if i % 100 == 1:
            temp += 6
            fault_ids.add(str(i))
        rows.append((str(i), room, f"{timestamp:%d-%m-%Y %H:%M}", f"{temp:.1f}", "in"))
    synthetic_df = parse_valid_readings(
        create_literal_df(spark, rows, READING_CELLS_SCHEMA)
    )
    scored_df = anomaly.find_faults(synthetic_df, str(tmp_path / "model"))
    assert {row.id for row in scored_df.where("faulty").collect()} == fault_ids


def test_predicts_calories_for_all_foods_outside_training_set(spark, data):
    expected = [
        (*key, calories)
        for key, (_, calories, day) in extract_food_nutrients(data).items()
        if calories is None or day >= TRAINING_END
    ]
    actual = rows_of(result_of(models.calorie_imputation, spark, data))
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= row[3] < math.inf for row in actual)


def test_calorie_imputation_beats_mean_baseline(spark, typical):
    predictions = (
        result_of(models.calorie_imputation, spark, typical).to_pandas().dropna()
    )
    rmse = root_mean_square(predictions.predicted_calories - predictions.calories_total)
    assert rmse < predictions.calories_total.std() / 4


def test_food_clusters_are_compact_and_converged(spark, data):
    expected = [
        (*key, *(amount / sum(grams) for amount in grams))
        for key, (grams, *_) in extract_food_nutrients(data).items()
        if min(grams) >= 0 and sum(grams) > 0
    ]
    actual = rows_of(run(models.food_clusters, spark, data))
    assert_same_rows([row[:5] for row in actual], expected)
    if actual:
        points = np.array([row[2:5] for row in actual])
        clusters = np.array([row[5] for row in actual])
        assert set(clusters) == set(range(6))
        centroids = np.array(
            [points[clusters == cluster].mean(0) for cluster in range(6)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(points)), clusters]
        assert (assigned_distances - distances.min(1)).max() <= 0.01
        assert (assigned_distances**2).sum() <= 0.15 * (
            (points - points.mean(0)) ** 2
        ).sum()


def test_models_handle_single_training_example(spark):
    food = "<total-fat>1</total-fat><carb>2</carb><protein>1</protein><calories total='21'/>"
    body = f"<n><food>{food}</food></n>"
    files = [(month, "p", dt.datetime(2024, month, 1), body) for month in (2, 3)]
    deliveries_df = create_literal_df(spark, files, DELIVERY_SCHEMA)
    assert rows_of(foods.impute_calories(deliveries_df, TRAINING_END)) == [
        (3, 1, 21.0, 21.0)
    ]
    assert {row[-1] for row in rows_of(foods.cluster_foods(deliveries_df))} == {0}

    rows = [(None, "A", f"01-{month}-2024 10:00", "20", "in") for month in (1, 2, 3)]
    rows += [(None, "A", f"01-{month}-2024 10:00", "5", "out") for month in (1, 3)]
    readings_df = parse_valid_readings(
        create_literal_df(spark, rows, READING_CELLS_SCHEMA)
    )
    assert (
        rows_of(forecast.forecast_room_means(readings_df, TRAINING_END))[0][-1] == 20.0
    )
    predictions_df = indoor_label.predict_indoor(readings_df, TRAINING_END).select(
        "label", "predicted"
    )
    assert_same_rows(predictions_df, [("in", "in"), ("out", "out")])
