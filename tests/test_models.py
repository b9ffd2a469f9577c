"""Tests for the models: holdout metrics, label leakage and scoring with saved models."""

import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, when

from chargegap import schemas
from chargegap.models import county_locator, dcfc_propensity, facility_type
from chargegap.plans import training
from chargegap.queries.stations import STATIONS_CLEAN_SQL, stations_clean
from chargegap.sources import scratch
from chargegap.sources.tables import load_geography
from tests.builders import make_station, create_df, write_parquet
from tests.comparing import assert_matches_sql, assert_same_rows, table_to_tuples


@pytest.fixture
def unseen_stations(tmp_path):
    rows = [
        make_station(1, station_name="Brandnew Suites", ev_network="Unheard Of"),
        make_station(2, station_name="BRANDNEW SUITES", ev_network="Unheard Of"),
        make_station(None, None, station_name=None, latitude=0, longitude=0),
    ]
    return write_parquet(tmp_path / "new.parquet", schemas.RAW_STATIONS, rows)


def get_holdout_fraction(labelled_rows):
    return sum(row.held_out for row in labelled_rows) / len(labelled_rows)


def assert_classification_quality(
    rows, label_col, prediction_col, report, min_accuracy
):
    labelled_rows = [row for row in rows if row[label_col] is not None]
    assert 0.15 <= get_holdout_fraction(labelled_rows) <= 0.25
    assert {row[prediction_col] for row in rows} <= {
        row[label_col] for row in labelled_rows if not row.held_out
    }
    is_correct = [row[label_col] == row[prediction_col] for row in rows if row.held_out]
    assert report["accuracy"] == pytest.approx(sum(is_correct) / len(is_correct))
    assert report["accuracy"] >= min_accuracy


def test_county_locator_predicts_county_from_coordinates(
    spark, medium_data, unseen_stations, tmp_path
):
    table_names = ("raw_stations", "zip_crosswalk", "counties")
    model_path = str(tmp_path / "model")
    input_paths = [f"{medium_data}/{name}.parquet" for name in table_names]
    rows = training.train_county_locator(spark, *input_paths, model_path).collect()
    report = training.read_report(spark, model_path)
    assert_classification_quality(
        rows, "known_county", "predicted_county", report, 0.95
    )
    predictions = training.score_stations(spark, model_path, unseen_stations).collect()
    assert len(predictions) == 3 and all(row.predicted_county for row in predictions)


def test_facility_classifier_predicts_type_from_name(
    spark, medium_data, unseen_stations, tmp_path
):
    model_path = str(tmp_path / "model")
    raw_path = f"{medium_data}/raw_stations.parquet"
    rows = training.train_facility_classifier(spark, raw_path, model_path).collect()
    assert_classification_quality(
        rows,
        "known_type",
        "predicted_type",
        training.read_report(spark, model_path),
        0.7,
    )
    predictions = training.score_stations(spark, model_path, unseen_stations)
    null_name_row, title_case_row, upper_case_row = predictions.orderBy("id").collect()
    assert title_case_row.predicted_type == upper_case_row.predicted_type == "HOTEL"
    assert null_name_row.predicted_type is not None


def test_facility_classifier_handles_hundreds_of_classes(spark, tmp_path):
    words = ["".join(letters) for letters in product("abcdefg", repeat=3)][:300]
    rows = [
        make_station(n, station_name=f"The {word} lot", facility_type=word.upper())
        for n, word in enumerate(words * 10)
    ]
    raw_path = write_parquet(tmp_path / "raw.parquet", schemas.RAW_STATIONS, rows)
    predictions = training.train_facility_classifier(
        spark, raw_path, str(tmp_path / "model")
    )
    assert predictions.select("predicted_type").distinct().count() == 300
    assert training.read_report(spark, str(tmp_path / "model"))["accuracy"] == 1


def train_facility_classifier(spark, examples, output_dir):
    training_df = create_df(
        spark, "known_type string, features array<string>", examples
    )
    facility_type.FacilityClassifier.train(training_df, str(output_dir / "model"))
    return facility_type.FacilityClassifier.load(spark, str(output_dir / "model"))


def test_scoring_spreads_small_input_with_high_fan_out_across_tasks(
    spark, tmp_path, monkeypatch
):
    num_types, num_stations = 1_000, 6_000
    model = train_facility_classifier(
        spark, [(f"T{n}", ["the", "lot"]) for n in range(num_types)], tmp_path
    )
    original_store = scratch.store
    predictions_per_task = []

    def store_spy(df, label):
        stored_df = original_store(df, label)
        if label == "answers":
            rows_per_file = stored_df.groupBy("_metadata.file_name").count()
            predictions_per_task.extend(
                count for _, count in table_to_tuples(rows_per_file)
            )
        return stored_df

    monkeypatch.setattr(scratch, "store", store_spy)
    model.predict(
        spark.range(num_stations).selectExpr(
            "array('the', 'lot', string(id)) AS features"
        )
    )
    assert sum(predictions_per_task) == num_stations
    assert max(predictions_per_task) * 2 * num_types < 2_500_000


@pytest.mark.parametrize("broadcast_evidence", [1, 100, 1_000_000])
def test_predictions_match_naive_bayes_reference_at_any_broadcast_threshold(
    spark, tmp_path, monkeypatch, broadcast_evidence
):
    rng = random.Random(3)
    token_lists = [
        ["lot", rng.choice("abc"), f"w{rng.randrange(90)}"][n % 3 :] for n in range(300)
    ]
    examples = [(rng.choice("AABCD"), tokens) for tokens in token_lists[:150]]
    token_counts = Counter(
        (label, token) for label, tokens in examples for token in tokens
    )
    priors = Counter(label for label, _ in examples)
    vocabulary = {token for _, token in token_counts}

    def predict_reference(tokens):
        known_tokens = vocabulary.intersection(tokens)
        scores = {}
        for label in sorted(
            {label for label, token in token_counts if token in known_tokens} or priors
        ):
            smoothed_total = sum(
                token_counts[label, token] + 0.05 for token in vocabulary
            )
            scores[label] = priors[label] * math.prod(
                (token_counts[label, t] + 0.05) / smoothed_total for t in known_tokens
            )
        return max(scores, key=scores.get)

    monkeypatch.setattr(facility_type, "_BROADCAST_EVIDENCE", broadcast_evidence)
    stations = create_df(
        spark, "id long, features array<string>", enumerate(token_lists)
    )
    predictions = train_facility_classifier(spark, examples, tmp_path).predict(stations)
    assert_same_rows(
        predictions.drop("features"),
        list(enumerate(map(predict_reference, token_lists))),
    )


def test_dcfc_propensity_meets_auc_and_calibration_thresholds(
    spark, medium_data, unseen_stations, tmp_path
):
    model_path = str(tmp_path / "model")
    raw_path = f"{medium_data}/raw_stations.parquet"
    rows = training.train_dcfc_propensity(spark, raw_path, model_path).collect()
    assert 0.15 <= get_holdout_fraction(rows) <= 0.25
    pos_scores, neg_scores = (
        [row.probability for row in rows if row.held_out and row.has_dcfc == has_dcfc]
        for has_dcfc in (True, False)
    )
    auc = sum((a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores) / (
        len(pos_scores) * len(neg_scores)
    )
    report = training.read_report(spark, model_path)
    assert auc >= 0.85 and report["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert report["mean_probability"] == pytest.approx(report["true_share"], abs=0.02)
    predictions = training.score_stations(spark, model_path, unseen_stations).collect()
    assert len(predictions) == 3 and all(0 < row.probability < 1 for row in predictions)


@pytest.mark.parametrize(
    ("model", "label", "false_label"),
    [
        (county_locator.CountyLocator, "known_county", "Elsewhere"),
        (facility_type.FacilityClassifier, "known_type", "CASTLE"),
        (dcfc_propensity.DcfcPropensity, "has_dcfc", True),
    ],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, small_data, tmp_path, model, label, false_label
):
    stations = stations_clean(spark, small_data)
    geography = load_geography(spark, small_data)
    examples = {
        "known_county": county_locator.build_labelled_points(stations, *geography),
        "known_type": facility_type.labelled_stations(stations),
        "has_dcfc": dcfc_propensity.build_labelled_stations(stations),
    }[label].checkpoint()
    corrupted_examples = examples.withColumn(
        label, when(col("held_out"), false_label).otherwise(col(label))
    )
    expected, actual = (
        training.train(model, df, str(tmp_path / name)).drop(label)
        for name, df in (("honest", examples), ("misled", corrupted_examples))
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("dcfc", [0, 1])
def test_training_handles_single_class_data(spark, tmp_path, dcfc):
    rows = [make_station(n, 2, dcfc, facility_type="PARK") for n in range(20)]
    raw_path = write_parquet(tmp_path / "raw.parquet", schemas.RAW_STATIONS, rows)
    dcfc_predictions = training.train_dcfc_propensity(
        spark, raw_path, str(tmp_path / "fast")
    )
    assert {round(row.probability) for row in dcfc_predictions.collect()} == {dcfc}
    assert training.read_report(spark, str(tmp_path / "fast"))["area_under_roc"] is None
    facility_predictions = training.train_facility_classifier(
        spark, raw_path, str(tmp_path / "hosts")
    )
    assert {row.predicted_type for row in facility_predictions.collect()} == {"PARK"}


def test_labels_aggregate_all_rows_per_station_or_coordinate(spark, odd_data):
    stations = stations_clean(spark, odd_data)
    geography = load_geography(spark, odd_data)
    with_id_sql = f"({STATIONS_CLEAN_SQL}) WHERE id IS NOT NULL"
    examples_by_sql = {
        f"SELECT id, min(facility_type) AS known_type FROM {with_id_sql} GROUP BY id": (
            facility_type.labelled_stations(stations)
        ),
        f"SELECT id, max(ev_dc_fast_num) > 0 AS has_dcfc FROM {with_id_sql} GROUP BY id": (
            dcfc_propensity.build_labelled_stations(stations)
        ),
        f"""SELECT latitude, longitude,
                   if(count(DISTINCT counties.county) = 1, max(counties.county), NULL) known_county
            FROM ({STATIONS_CLEAN_SQL}) LEFT JOIN zip_crosswalk USING (zip)
            LEFT JOIN counties USING (county_fips)
            WHERE latitude BETWEEN 32 AND 42 AND longitude BETWEEN -125 AND -114 GROUP BY ALL""": (
            county_locator.build_labelled_points(stations, *geography)
        ),
    }
    for reference_sql, examples in examples_by_sql.items():
        assert_matches_sql(
            examples.drop("features", "held_out"), reference_sql, odd_data
        )
