"""Tests for the command-line interface."""

import pytest

from spendline import StoredTable
from spendline.catalog import get_reference_sql
from spendline.cli import main
from spendline.plans.delivery import daily_open_backlog
from tests.support import assert_matches_sql


def test_list_prints_query_names_and_descriptions(capsys):
    main(["list"])
    assert (
        "kpi_summary                     The eight headline figures"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("monthly_trend", "monthly_trend"), ("item_version_history", "item_history")],
)
def test_run_writes_and_prints_result(
    spark, awkward_folder, tmp_path, capsys, name, table
):
    main(["run", name, awkward_folder, "--target", str(tmp_path)])
    stored_df = StoredTable(spark, f"{tmp_path}/{table}").read()
    assert not stored_df.isEmpty() and stored_df.columns[0] in capsys.readouterr().out


def test_parameters_are_parsed_by_type(spark, awkward_folder, tmp_path):
    options = ["--set", "as_of=2024-03-31", "--target", str(tmp_path)]
    main(["run", "daily_open_backlog", awkward_folder, *options])
    sql = get_reference_sql(daily_open_backlog).replace("2025-12-31", "2024-03-31")
    stored_df = StoredTable(spark, f"{tmp_path}/daily_open_backlog").read()
    assert_matches_sql(stored_df, awkward_folder, sql)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["nonsense", "anywhere"], "no query or job 'nonsense'"),
        (["kpi_summary", "anywhere", "--set", "colour=red"], "no parameter 'colour'"),
        (["kpi_summary", "anywhere", "--set", "sla_days=soon"], "'soon'"),
    ],
)
def test_run_rejects_invalid_arguments(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert message in capsys.readouterr().err
