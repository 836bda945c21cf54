"""Test approximate aggregates against exact results, and ML models against held-out lines."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import mean, median, mode

import pytest

from spendloom.errors import MissingInputError, DataValidationError
from spendloom.models import training
from spendloom.plans import profiles, sql, suggestions
from spendloom.sources.store import TableStore
from tests.support import collect_by_key, line, run_sql, write_inputs


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    rows_by_scope = defaultdict(list, {("all", ""): []})
    for row in run_sql(data_dir, "FROM po_lines").to_pylist():
        rows_by_scope["all", ""].append(row)
        if row["plant_code"] is not None:
            rows_by_scope["plant", row["plant_code"]].append(row)

    estimates = profiles.approx_distinct_profile(spark, data_dir).collect()
    assert Counter((row.scope, row.plant_code) for row in estimates) == dict.fromkeys(
        rows_by_scope, 4
    )
    for estimate in estimates:
        rows = rows_by_scope[estimate.scope, estimate.plant_code]
        exact_count = len({row[estimate.column_name] for row in rows} - {None})
        assert estimate.row_count == len(rows)
        assert estimate.distinct_estimate == pytest.approx(exact_count, rel=0.05)


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, data_dir):
    values_by_category = defaultdict(list)
    query = "FROM po_lines WHERE po_value_usd NOT NULL ORDER BY po_value_usd"
    for row in run_sql(data_dir, query).to_pylist():
        values_by_category[row["vendor_category"] or "<NULL>"].append(
            row["po_value_usd"]
        )

    estimates = profiles.approx_value_quantiles(spark, data_dir).collect()
    assert Counter(row.vendor_category for row in estimates) == dict.fromkeys(
        values_by_category, 5
    )
    for category, percentile, count, estimate in estimates:
        values = values_by_category[category]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.005 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_quantile_estimates_preserve_precision_of_large_amounts(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, po_lines=[line("1-1", value="1234567890123456.78")]
    )
    estimates = collect_by_key(
        profiles.approx_value_quantiles(spark, input_dir),
        "percentile",
        "value_estimate",
    )
    assert set(estimates.values()) == {Decimal("1234567890123456.78")}


def test_reports_all_heavy_hitters_and_no_infrequent_lines(spark, data_dir):
    estimates_df = profiles.approx_busiest_lines(spark, data_dir)
    for table in ("gr_postings", "ir_postings"):
        exact_counts = Counter(
            run_sql(data_dir, f"FROM {table}")["po_line_id"].drop_null().to_pylist()
        )
        total = exact_counts.total()
        heavy_hitters = collect_by_key(
            estimates_df.where(f"table_name = '{table}'"),
            "po_line_id",
            "rows_estimate",
            "total_rows",
        )
        assert {
            key for key, count in exact_counts.items() if count >= 0.01 * total
        } <= set(heavy_hitters)
        for key, (estimate, total_rows) in heavy_hitters.items():
            assert total_rows == total and exact_counts[key] >= 0.005 * total >= abs(
                estimate - exact_counts[key]
            )


def report(spark, store_dir, model_name):
    return TableStore(spark, store_dir).current().reports[f"models/{model_name}"]


def test_nis_line_classifier_beats_baseline(spark, medium_dir, tmp_path):
    predictions_df = suggestions.predict_nis_line(spark, medium_dir, tmp_path)
    holdout_query = f"""
        SELECT po_line_id, nullif(nis_line, '') AS label FROM ({sql.render_query("kept_lines")})
        WHERE (label NOT NULL AND po_creation_date < DATE '2025-07-01') IS NOT TRUE"""
    labels = {
        row["po_line_id"]: row["label"]
        for row in run_sql(medium_dir, holdout_query).to_pylist()
    }
    assert collect_by_key(predictions_df, "po_line_id", "actual_nis_line") == labels

    predictions = collect_by_key(predictions_df, "po_line_id", "predicted_nis_line")
    correct = [predictions[key] == label for key, label in labels.items() if label]
    metrics = report(spark, tmp_path, "nis_line")
    assert metrics["accuracy"] == pytest.approx(sum(correct) / len(correct))
    assert metrics["accuracy"] >= metrics["baseline_accuracy"] + 0.3


def split_by_date(data_dir, labels_query):
    """Return the training labels, and the role and label of each held-out line by line ID."""
    rows = run_sql(
        data_dir,
        f"""SELECT po_line_id, label,
                   label NOT NULL AND po_creation_date < DATE '2025-07-01' AS early
            FROM ({labels_query})""",
    ).to_pylist()
    holdout = {
        row["po_line_id"]: (
            "unlabelled" if row["label"] is None else "test",
            row["label"],
        )
        for row in rows
        if not row["early"]
    }
    return [row["label"] for row in rows if row["early"]], holdout


def test_spend_type_classifier_beats_baseline(spark, medium_dir, tmp_path):
    train_labels, holdout = split_by_date(
        medium_dir,
        f"""SELECT po_line_id, po_creation_date,
                   if(requires_confirmation, NULL, spend_type) AS label
            FROM ({sql.render_query("kept_lines")})
            LEFT JOIN ({sql.render_query("mapping_detail")}) USING (po_line_id)""",
    )
    predictions_df = suggestions.suggest_spend_type(spark, medium_dir, tmp_path)
    assert (
        collect_by_key(predictions_df, "po_line_id", "row_role", "actual_spend_type")
        == holdout
    )
    assert all(
        0 <= value <= 1
        for value in collect_by_key(predictions_df, "po_line_id", "confidence").values()
    )

    predictions = collect_by_key(predictions_df, "po_line_id", "suggested_spend_type")
    test_labels = {
        key: label for key, (role, label) in holdout.items() if role == "test"
    }
    accuracy = mean(predictions[key] == label for key, label in test_labels.items())
    assert (
        accuracy
        >= list(test_labels.values()).count(mode(train_labels)) / len(test_labels) + 0.2
    )
    assert report(spark, tmp_path, "spend_type")["accuracy"] == pytest.approx(accuracy)


def test_lead_time_model_beats_baseline(spark, medium_dir, tmp_path):
    train_labels, holdout = split_by_date(
        medium_dir,
        f"""SELECT po_line_id, po_creation_date,
                   min(posting_date) FILTER (quantity > 0) - po_creation_date AS days,
                   if(days >= 0, days, NULL) AS label
            FROM ({sql.render_query("kept_lines")}) LEFT JOIN gr_postings USING (po_line_id)
            WHERE po_creation_date NOT NULL GROUP BY 1, 2""",
    )
    predictions_df = suggestions.predict_receipt_lead_time(spark, medium_dir, tmp_path)
    assert (
        collect_by_key(predictions_df, "po_line_id", "row_role", "actual_days")
        == holdout
    )

    predictions = collect_by_key(predictions_df, "po_line_id", "predicted_days")
    median_days = median(train_labels)
    test_labels = {key: days for key, (role, days) in holdout.items() if role == "test"}
    mae = mean(abs(predictions[key] - days) for key, days in test_labels.items())
    metrics = report(spark, tmp_path, "lead_time")
    assert all(0 <= days < 3650 for days in predictions.values())
    assert mae <= 0.75 * mean(abs(median_days - days) for days in test_labels.values())
    assert (
        pytest.approx(mae)
        == metrics["mean_absolute_error"]
        < metrics["promised_date_error"]
    )


def test_saved_models_reproduce_predictions_on_new_export(spark, small_dir, tmp_path):
    store_dir = tmp_path / "store"
    columns = ("predicted_nis_line", "confidence", "predicted_days")
    recent_lines = run_sql(
        small_dir, "FROM po_lines ORDER BY po_creation_date DESC LIMIT 80"
    ).to_pylist()
    export_dir = write_inputs(tmp_path / "later", po_lines=recent_lines)
    with pytest.raises(MissingInputError, match="models/nis_line"):
        suggestions.score_export(spark, export_dir, store_dir)

    jobs = ("predict_nis_line", "suggest_spend_type", "predict_receipt_lead_time")
    prediction_dfs = [
        getattr(suggestions, job)(spark, small_dir, store_dir) for job in jobs
    ]
    scores_df = suggestions.score_export(spark, export_dir, store_dir)
    for df, column in zip(prediction_dfs, columns, strict=True):
        before, after = collect_by_key(df, "po_line_id", column), collect_by_key(
            scores_df, "po_line_id", column
        )
        common_keys = before.keys() & after.keys()
        assert len(common_keys) > 40 and all(
            before[key] == after[key] for key in common_keys
        )


def test_hashes_all_tokens_at_given_width_and_rejects_oversized_model(spark):
    train_df = spark.range(100).selectExpr(
        "array(string(id)) AS tokens", "id AS actual"
    )
    hasher, _ = training.train_duration_model(train_df, 100, hash_width=8).stages
    assert hasher.getNumFeatures() == 8
    assert all(
        row.features.numNonzeros() == 1 for row in hasher.transform(train_df).collect()
    )
    with pytest.raises(DataValidationError, match="lower hash_width to 4194"):
        training.train_classifier(train_df, list(map(str, range(1_000))), 100)


def test_rejects_high_cardinality_labels(spark, small_dir, monkeypatch):
    monkeypatch.setattr(suggestions, "MAX_LABELS", 2)
    with pytest.raises(DataValidationError, match="too many"):
        suggestions.predict_nis_line(spark, small_dir)


@pytest.mark.parametrize("labels", [[], ["Fuel"], ["Fuel", "Fuel", "Rent"]], ids=len)
def test_classifier_handles_few_or_no_labels(spark, tmp_path, labels):
    labelled_lines = [
        line(f"1-{n}", nis_line=label, po_creation_date="2024-01-01")
        for n, label in enumerate(labels)
    ]
    input_dir = write_inputs(
        tmp_path,
        po_lines=[*labelled_lines, line("2-1", None, None, description="unseen")],
    )
    predictions = collect_by_key(
        suggestions.predict_nis_line(spark, input_dir),
        "po_line_id",
        "row_role",
        "predicted_nis_line",
    )
    assert predictions == {"2-1": ("unlabelled", labels[0] if labels else None)}


def test_lead_times_are_finite_and_non_negative_for_edge_cases(spark, awkward_dir):
    predicted_days = collect_by_key(
        suggestions.predict_receipt_lead_time(spark, awkward_dir),
        "po_line_id",
        "predicted_days",
    )
    assert predicted_days and all(
        0 <= value < float("inf") for value in predicted_days.values()
    )
