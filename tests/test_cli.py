"""Test the CLI end to end, from raw records to the published table."""

import pytest

from tillwatch import cli
from tillwatch.plans.catalog import QUERIES
from tillwatch.sources.inputs import RAW_TRANSACTIONS, WATCHLISTS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_load_train_and_publish(spark, odd, warehouse, capsys):
    input_args = [
        "--records",
        odd.path(RAW_TRANSACTIONS),
        "--watchlists",
        odd.path(WATCHLISTS),
    ]
    for command in (
        ["load", *input_args, "--reset"],
        ["train"],
        ["publish", "--view", "decisions"],
    ):
        cli.main([*command, "--warehouse", warehouse.root])
    output = capsys.readouterr().out
    assert f"{warehouse.gold.read().count()} gold rows written" in output
    assert "validation_auc" in output and "overall_recall" in output
    assert spark.table("decisions").count() == warehouse.published.read().count() > 0


def test_query_writes_result(spark, odd, tmp_path):
    cli.main(
        [
            "query",
            "parse_money_fields",
            "--data",
            odd.folder,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == odd.raw.count()


@pytest.mark.parametrize(
    "arguments", [["no_such_query"], ["parse_money_fields", "--warehouse", "unused"]]
)
def test_query_rejects_invalid_arguments(odd, arguments):
    with pytest.raises(SystemExit, match=arguments[0]):
        cli.main(["query", *arguments, "--data", odd.folder])


def test_error_identifies_missing_model_or_table(tmp_path):
    with pytest.raises(SystemExit, match="no model has been stored"):
        cli.main(["publish", "--warehouse", str(tmp_path)])
    with pytest.raises(SystemExit, match="nothing at .*scored_transactions"):
        cli.main(["query", "business_summary", "--data", str(tmp_path)])


def test_list_prints_every_query_with_one_line_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
