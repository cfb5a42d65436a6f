"""Tests comparing single-pass rolling means of booking curves with Spark's sliding windows."""

import pytest

from panelcast.columns import DATE, STORE
from panelcast.operators import leads
from panelcast.session import sql_settings
from tests.comparison import assert_same_rows
from tests.frames import panel, get_physical_plan


@pytest.mark.parametrize(("days", "batch_rows"), [(7, "5"), (2, "10000")])
def test_single_pass_matches_sliding_windows_exactly(spark, days, batch_rows):
    panel_df = panel(
        spark, a=[n * n % 13 for n in range(30)], b=[5] * 7, c=[10**12] * 9
    )
    df = panel_df.selectExpr(
        STORE, DATE, "visitors AS x_1", "if(visitors < 9, NULL, visitors / 7) AS x_2"
    )
    window = f"PARTITION BY {STORE} ORDER BY {DATE}"
    divisor = f"if(row_number() OVER ({window}) > {days}, {days}, NULL)"
    frame = f"{days} PRECEDING AND 1 PRECEDING"
    leads_by_name = {f"x_mean_{days}_1": 1, f"x_mean_{days}_2": 2, f"x_mean_{days}": 1}
    means = [
        f"sum(x_{lead}) OVER ({window} ROWS BETWEEN {frame}) / {divisor} AS {name}"
        for name, lead in leads_by_name.items()
    ]

    result_df = leads.add_rolling_curves(df, "x", [1, 2], days)
    assert "Window" not in get_physical_plan(result_df)
    with sql_settings(
        spark,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows},
        override=True,
    ):
        assert_same_rows(result_df, df.selectExpr("*", *means), tolerance=0)
