import json
from datetime import date

import pytest

from barlake.cli import main, parameter
from barlake.plans.analyst_sql import ReadOnlyError
from barlake.queries import streams_sql
from barlake.storage.fencing import TimeLimitError
from tests.builders import make_bar, make_df, values
from tests.compare import run_duckdb_query

CLIENT_SOURCE = """
from datetime import datetime


def newest_bar(request):
    return {"bar_ts": datetime(2024, 7, 1, 3), "close_price": 7.0, "long_name": request.symbol}
"""


@pytest.fixture
def run(spark, lake):
    def run_command(command: str, *args: object) -> None:
        options = (
            "--lake",
            lake.root,
            "--database",
            lake.database,
            "--reader-seconds",
            0,
        )
        main(list(map(str, (command, *options, *args))))

    return run_command


def test_lake_commands_end_to_end(spark, lake, run, awkward_dir, tmp_path, capsys):
    make_df(spark, [make_bar("OLD3", 20240104)]).write.parquet(
        str(tmp_path / "history")
    )
    run("import", tmp_path / "history")
    run("watch")
    assert not lake.refined.partitions()

    run("extract", "--inputs", awkward_dir, "--run-date", 20240702, "--announce")
    run("watch", "--mode", "incremental")
    assert lake.scan_refined().count() == lake.scan_raw().count() > 1

    run("backfill", "--inputs", awkward_dir, 20240702, 20240703)
    run("resume", "--inputs", awkward_dir, 20240703, 20240704)
    assert list(lake.commits()) == [20240105, 20240702, 20240703, 20240704]
    run("transform", "--mode", "committed", "--run-date", 20240704)
    run("compact")
    run("vacuum", tmp_path / "thin", "--target-database", f"{lake.database}_thin")
    assert (
        spark.table(f"{lake.database}_thin.raw_stocks").count()
        <= lake.scan_raw().count()
    )

    statement = "SELECT name FROM refined_stocks WHERE ticker = :t LIMIT :n"
    run("sql", statement, "--param", "t=OLD3", "--param", "n=1")
    assert "OLD3 Inc" in capsys.readouterr().out
    run("rollback", 20240105)
    assert lake.scan_refined().filter("ticker = 'OLD3'").isEmpty()


def test_repair_read_only_sql_time_limit_and_history(
    spark, lake, run, awkward_dir, tmp_path
):
    run(
        "repair",
        "--inputs",
        awkward_dir,
        "--run-date",
        20240702,
        "--zone",
        "America/Sao_Paulo",
    )
    assert lake.scan_refined().count() == lake.scan_raw().count() > 0
    with pytest.raises(ReadOnlyError):
        run("sql", "DROP TABLE raw_stocks", "--read-only")
    for command in (["transform"], ["extract", "--inputs", awkward_dir]):
        with pytest.raises(TimeLimitError):
            run(*command, "--time-limit", 0, "--run-date", 20240703)
    assert list(lake.commits()) == [20240702]

    main(
        [
            "history",
            str(tmp_path / "bars"),
            ".XQ=America/Santiago",
            "--inputs",
            awkward_dir,
        ]
    )
    bars_df = spark.read.parquet(str(tmp_path / "bars"))
    assert set(values(bars_df, "exchange", "utc_offset_seconds")) == {("XQ", -4 * 3600)}


def test_parameter_parses_types_and_preserves_leading_zeros():
    raw_params = [
        "a=12",
        "a=0012",
        "a:string=12",
        "a=-1.5",
        "a=true",
        "a:date=2024-01-05",
        "a=b=c",
    ]
    expected = [12, "0012", "12", -1.5, True, date(2024, 1, 5), "b=c"]
    assert [repr(parameter(raw_param)[1]) for raw_param in raw_params] == list(
        map(repr, expected)
    )
    with pytest.raises(ValueError):
        parameter("a:colour=red")


def test_day_command_with_list_file_and_live_client(spark, lake, run, tmp_path):
    list_path = tmp_path / "tickers.json"
    client_path = tmp_path / "made_up_client.py"
    list_path.write_text(json.dumps({"tickers": ["A3", "B4"]}, indent=4))
    client_path.write_text(CLIENT_SOURCE)
    spark.sparkContext.addPyFile(str(client_path))
    run(
        "day",
        "--lookup",
        "made_up_client:newest_bar",
        "--lists",
        list_path,
        "--run-date",
        20240702,
    )
    assert values(lake.scan_refined(), "name", "datatrade", "close_price") == [
        ("A3.SA", 20240701, 7.0),
        ("B4.SA", 20240701, 7.0),
    ]


def test_invalid_input_fails_before_modifying_catalog(spark, lake, run):
    with pytest.raises(ValueError, match="20241399 is not a date"):
        run("transform", "--run-date", 20241399)
    for command in (["transform"], ["sql", "SELECT 1"]):
        with pytest.raises(FileNotFoundError, match="no raw table"):
            run(*command)
    assert not spark.catalog.databaseExists(lake.database)


def test_stream_command_processes_available_data_and_stops(
    spark, lake, run, awkward_dir
):
    run("stream", "feed-landing", "--inputs", awkward_dir)
    ingested_df = spark.read.parquet(lake.path("raw/updates"))
    assert (
        ingested_df.count()
        == run_duckdb_query(streams_sql.STREAM_FEED_INGEST, awkward_dir).num_rows
    )


def test_query_command_writes_parquet_output(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "market_breadth",
            "--inputs",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "advance_decline_line" in spark.read.parquet(str(tmp_path / "out")).columns
