"""End-to-end tests for job outputs, idempotency and resumability."""

import shutil

import pytest
from pyspark.sql.functions import avg

from panelcast import cli
from panelcast.columns import MODEL_INPUTS
from panelcast.models.linear import LinearModel
from panelcast.plans import errors, outage, preparation
from panelcast.sources.storage import read_json
from panelcast.sources.tables import InputError
from tests import brute_force
from tests.comparison import ExpectedResults, assert_same_rows
from tests.frames import compute_rmsle, to_pandas

SMALL_MODEL_PARAMS = {"trees": 3, "learning_rate": 0.5, "min_leaf_rows": 5}
SMALL_GRIDS = {
    "coarse_grid": {"max_depth": [1, 3], "trees": [1]},
    "fine_grid": {"trees": [1, 2]},
}

pytestmark = pytest.mark.usefixtures("started_jobs")


def read_submission(spark, output_dir) -> dict:
    df = spark.read.csv(f"{output_dir}/submission.csv", header=True)
    assert df.columns == ["id", "visitors"]
    return {row.id: float(row.visitors) for row in df.collect()}


def get_part_file_mtimes(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


@pytest.fixture(scope="module")
def expected(odd_dir):
    return ExpectedResults(odd_dir)


@pytest.fixture(scope="module")
def beats_the_mean(odd_features):
    """Return a check that a forecast covers the holdout, is non-negative and beats the training mean on RMSLE."""
    train_mean = odd_features.train_rows().agg(avg("visitors")).first()[0]

    def check_forecast(forecast) -> bool:
        actual = forecast["actual"]
        predicted = forecast["predicted"]
        is_valid = (
            len(forecast) == odd_features.holdout_dates.row_count()
            and (predicted >= 0).all()
        )
        return is_valid and compute_rmsle(actual, predicted) < compute_rmsle(
            actual, train_mean
        )

    return check_forecast


@pytest.mark.parametrize("name", ["interim_tables_build"])
def test_job_is_idempotent(spark, odd_dir, expected, tmp_path, name):
    job = cli.get_jobs()[name]
    job(spark, odd_dir, str(tmp_path))
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), expected[name])


def test_repair_rerun_overwrites_only_outage_partition(
    spark, odd_dir, expected, tmp_path
):
    table_path = tmp_path / "air_bookings"
    outage.booking_outage_repair(spark, odd_dir, str(tmp_path))
    snapshot = spark.read.parquet(str(table_path)).toArrow()
    mtimes = get_part_file_mtimes(table_path / "period=regular")

    assert_same_rows(
        outage.booking_outage_repair(spark, odd_dir, str(tmp_path)),
        expected["booking_outage_repair"],
    )
    assert_same_rows(spark.read.parquet(str(table_path)), snapshot)
    assert get_part_file_mtimes(table_path / "period=regular") == mtimes
    assert (
        snapshot.to_pandas()
        .query("period == 'outage'")["reserve_datetime"]
        .isna()
        .all()
    )


def test_preparation_validates_inputs_before_writing(spark, tmp_path):
    with pytest.raises(InputError, match="air_visit_data is missing"):
        preparation.interim_tables_build(spark, str(tmp_path), f"{tmp_path}/interim")
    assert not (tmp_path / "interim").exists()


def test_stored_future_table_includes_all_lead_times(odd_features):
    future_pdf = to_pandas(odd_features.future)
    for measure in ("total_reservations", "total_reservations_nbrs"):
        curves_pdf = future_pdf[[f"{measure}_{lead}" for lead in range(1, 40)]]
        assert list(curves_pdf.iloc[:, 0]) == list(future_pdf[measure])
        assert (curves_pdf.diff(axis=1).iloc[:, 1:] <= 1e-12).all(axis=None)


@pytest.mark.job("ridge_forecast_job")
def test_ridge_job_holdout_and_future_forecasts_match_saved_model(
    job, spark, odd_dir, odd_features
):
    result_pdf = job.rows.to_pandas()
    model = LinearModel.load(spark, f"{job.folder}/model")

    def predict(row):
        non_null = {
            name: value
            for name, value in row.items()
            if value is not None and value == value
        }
        active_terms = [term for term in model.terms if term.coefficient]
        return model.intercept + sum(
            t.coefficient * (non_null.get(t.feature, 0) - t.mean) / t.std
            for t in active_terms
        )

    targets_by_stage = {
        "holdout": odd_features.holdout_targets(),
        "future": odd_features.future,
    }
    for stage, targets_df in targets_by_stage.items():
        reference = brute_force.forecast_recursively(
            predict, to_pandas(targets_df), to_pandas(odd_features.panel)
        )
        reference = {
            f"{store}_{day}": value for (store, day), value in reference.items()
        }
        assert result_pdf[result_pdf["stage"] == stage].set_index("id")[
            "predicted"
        ].to_dict() == pytest.approx(reference)
    assert read_submission(spark, job.folder) == pytest.approx(reference)

    summary = read_json(spark, f"{job.folder}/summary.json")
    holdout_pdf = result_pdf.dropna()
    assert set(holdout_pdf["stage"]) == {"holdout"}
    assert summary["holdout"]["rmsle"] == pytest.approx(
        compute_rmsle(holdout_pdf["actual"], holdout_pdf["predicted"])
    )
    overall_df = errors.forecast_metrics(spark, odd_dir, f"{job.folder}/holdout").where(
        "dimension = 'all'"
    )
    assert overall_df.drop("dimension", "group_name").first().asDict() == pytest.approx(
        summary["holdout"]
    )
    assert (
        summary["selected_count"]
        == len(summary["selected_features"])
        >= len(model.inputs)
    )
