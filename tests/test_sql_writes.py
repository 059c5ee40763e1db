"""Test that SQL writes respect the single-writer lease and reads are never rejected."""

import uuid

import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import array, lit

from barlake.plans import maintenance
from barlake.plans.analyst_sql import ReadOnlyError, run_sql, find_affected_tables
from barlake.plans.statements import find_write_locations
from barlake.plans.transform import run_transform
from barlake.storage.lake import RAW_TABLE, REFINED_TABLE, Lake
from barlake.storage.lease import TableLockedError
from tests.builders import get_file_mtimes, make_bar, make_df, values

RAW = [RAW_TABLE]
REFINED = [REFINED_TABLE]
BOTH = [RAW_TABLE, REFINED_TABLE]

READ_STATEMENTS = [
    "SELECT 'INSERT INTO refined_stocks' AS `drop` FROM raw_stocks -- TRUNCATE",
    "WITH latest AS (TABLE refined_stocks) FROM latest SELECT ticker",
    "SELECT * FROM IDENTIFIER(:name)",
    "SHOW TABLES LIKE :name",
    "SHOW PARTITIONS raw_stocks",
    "DESCRIBE EXTENDED refined_stocks",
    "EXPLAIN INSERT INTO refined_stocks TABLE refined_stocks",
    "REFRESH TABLE refined_stocks",
    "CREATE OR REPLACE VIEW recent AS TABLE refined_stocks",
]
LAKE_WRITE_STATEMENTS = {
    "INSERT INTO refined_stocks TABLE refined_stocks": REFINED,
    "/* SELECT */ insert overwrite `RAW_stocks` TABLE raw_stocks": RAW,
    "WITH x AS (TABLE raw_stocks) INSERT INTO spark_catalog.{db}.raw_stocks TABLE x": RAW,
    "FROM raw_stocks INSERT INTO raw_stocks SELECT * INSERT INTO refined_stocks SELECT 1": BOTH,
    "TRUNCATE TABLE refined_stocks": REFINED,
    "DROP TABLE raw_stocks": RAW,
    "ALTER TABLE refined_stocks DROP PARTITION (datatrade = 20240104)": REFINED,
    "ALTER TABLE raw_stocks SET LOCATION '/elsewhere'": RAW,
    "DELETE FROM refined_stocks WHERE ticker = :name": REFINED,
    "INSERT INTO other_name TABLE other_name": REFINED,
    'INSERT OVERWRITE DIRECTORY "{root}/raw/../raw/stocks/x=1" USING parquet SELECT 1': RAW,
    'INSERT OVERWRITE DIRECTORY USING parquet OPTIONS (path "{root}") SELECT 1': BOTH,
    'CREATE TABLE mine USING parquet LOCATION "{root}/refined" AS SELECT 1': REFINED,
    'CREATE TABLE mine USING parquet OPTIONS (path "{root}/refined") AS SELECT 1': REFINED,
    "INSERT INTO IDENTIFIER(:name) TABLE refined_stocks": BOTH,
    "INSERT INTO parquet.`{root}/refined/stocks` TABLE refined_stocks": BOTH,
    "EXECUTE IMMEDIATE 'DROP TABLE raw_stocks'": BOTH,
    "EXPLAIN EXECUTE IMMEDIATE 'DROP TABLE raw_stocks'": BOTH,
    "BEGIN DROP TABLE raw_stocks; END": BOTH,
    "DROP DATABASE {db} CASCADE": BOTH,
}
NON_LAKE_WRITE_STATEMENTS = [
    "CREATE TABLE notes USING parquet AS SELECT ticker FROM refined_stocks",
    "INSERT INTO notes VALUES (:name)",
    'INSERT OVERWRITE DIRECTORY "{root}/raw/stocks_export" USING csv TABLE notes',
]
PARAMETERS = {"name": "refined_stocks"}


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> Lake:
    root = tmp_path_factory.mktemp("sql") / "it's a lake"
    lake = Lake(spark, str(root), f"test_{uuid.uuid4().hex}")
    maintenance.import_history(
        lake, make_df(spark, [make_bar("A", 20240104)]), commit=True
    )
    run_transform(lake)
    run_sql(
        lake,
        "CREATE TABLE other_name USING parquet LOCATION ?",
        [lake.refined.location],
    )
    return lake


def render_statement(lake: Lake, statement: str) -> tuple[str, dict | None]:
    sql = statement.format(root=lake.root, db=lake.database)
    return sql, PARAMETERS if ":name" in sql else None


@pytest.mark.parametrize("statement", READ_STATEMENTS)
def test_reads_succeed_while_tables_are_locked(lake, statement):
    with lake.writing(*BOTH):
        run_sql(lake, *render_statement(lake, statement), read_only=True)


@pytest.mark.parametrize("statement", LAKE_WRITE_STATEMENTS)
def test_write_is_rejected_without_side_effects_when_locked_or_read_only(
    spark, lake, statement
):
    write_locations = find_write_locations(
        spark, *render_statement(lake, statement), lake.database
    )
    assert (
        find_affected_tables(lake, write_locations) == LAKE_WRITE_STATEMENTS[statement]
    )
    mtimes_before = get_file_mtimes(lake.root)
    with lake.writing(LAKE_WRITE_STATEMENTS[statement][-1]), pytest.raises(
        TableLockedError
    ):
        run_sql(lake, *render_statement(lake, statement))
    with pytest.raises(ReadOnlyError):
        run_sql(lake, *render_statement(lake, statement), read_only=True)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_analyst_tables_require_no_lease(lake):
    with lake.writing(*BOTH):
        for statement in NON_LAKE_WRITE_STATEMENTS:
            with pytest.raises(ReadOnlyError):
                run_sql(lake, *render_statement(lake, statement), read_only=True)
            run_sql(lake, *render_statement(lake, statement))
        assert values(run_sql(lake, "TABLE notes").read()) == [
            ("A",),
            ("refined_stocks",),
        ]
        with pytest.raises(ParseException):
            run_sql(lake, "SELEC 1")


def test_list_and_column_parameters_are_bound_as_values(lake):
    statement = "SELECT ticker FROM raw_stocks WHERE array_contains(:wanted, ticker)"
    assert values(run_sql(lake, statement, {"wanted": ["A", "B"]}).read()) == [("A",)]
    assert values(run_sql(lake, statement, {"wanted": array(lit("B"))}).read()) == []


def test_write_acquires_only_target_table_lease(lake):
    with lake.writing(REFINED_TABLE):
        run_sql(
            lake,
            "INSERT INTO raw_stocks (ticker, datatrade, dataproc) VALUES ('B', 1, 2)",
        )
    assert lake.raw.partitions() == [2, 20240105]
    with lake.writing(*BOTH):
        assert run_sql(lake, "TABLE raw_stocks", client_names=True).read().count() == 2
