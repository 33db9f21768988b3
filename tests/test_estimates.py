"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from aquagrade.jobs.screening import approx_ambient_percentiles, approx_flagged_results
from aquagrade.statements import render_statement
from tests.comparing import collect_rows, run_sql


@pytest.fixture(params=["supplied", "messy"])
def folder(request, data_dir, messy_dir) -> str:
    return messy_dir if request.param == "messy" else str(data_dir / "sf0.1")


def test_approx_percentiles_are_observed_values_within_rank_error(spark, folder):
    reference_rows = run_sql(folder, render_statement("ambient_values"))
    values_by_char = {row["char_id"]: row["ambient"] for row in reference_rows}
    rows = collect_rows(approx_ambient_percentiles(spark, folder))
    assert sorted((row["char_id"], row["pct"]) for row in rows) == [
        (char_id, pct)
        for char_id in sorted(values_by_char)
        for pct in (1, 5, 50, 95, 99)
    ]
    for row in rows:
        values = values_by_char[row["char_id"]]
        quantile = row["pct"] / 100
        assert row["n_values"] == len(values)
        assert row["cutoff"] in values
        assert (
            bisect_left(values, row["cutoff"]) <= (quantile + 0.001) * len(values) + 1
        )
        assert (
            bisect_right(values, row["cutoff"]) >= (quantile - 0.001) * len(values) - 1
        )


def test_approx_flagged_counts_are_within_five_percent(spark, folder):
    def index_by_grouping_key(rows: list[dict]) -> dict[tuple, int]:
        return {tuple(row.values())[:-1]: tuple(row.values())[-1] for row in rows}

    exact = index_by_grouping_key(
        run_sql(folder, render_statement("exact_flagged_results"))
    )
    estimated = index_by_grouping_key(
        collect_rows(approx_flagged_results(spark, folder))
    )
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)
