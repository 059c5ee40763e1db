"""Jobs that audit the raw table and write their results to separate tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from barlake.functions.dates import month_key
from barlake.operators.quality import (
    compute_batch_health,
    build_validation_rules,
    with_failure_reasons,
)
from barlake.operators.sketches import RUN_SUMMARY_SCHEMA, run_summaries
from barlake.operators.versions import build_company_periods
from barlake.schemas import INT, declare
from barlake.storage.lake import Lake
from barlake.storage.scratch import checkpoint
from barlake.storage.table import Table

log = logging.getLogger(__name__)

COMPANY_TABLE = "company_history"

_STORED_SUMMARY_SCHEMA = declare(
    **{field.name: field.dataType for field in RUN_SUMMARY_SCHEMA}, run_month=INT
)


@dataclass(frozen=True)
class BatchAudit:
    schema: StructType
    row_count: int
    batches: DataFrame


@dataclass(frozen=True)
class ValidationReport:
    """Validation results. Every input row is in exactly one of ``clean`` and ``quarantine``."""

    clean: Table
    quarantine: Table
    fault_counts: dict[str, int]


def audit_batches(raw_df: DataFrame) -> BatchAudit:
    """Report the raw table's schema, row count and per-batch health metrics."""
    batch_health_df = checkpoint(compute_batch_health(raw_df))
    batch_count, row_count = batch_health_df.agg(count("*"), F.sum("row_count")).first()
    log.info(
        "%d rows in %d batches with schema %s",
        row_count or 0,
        batch_count,
        raw_df.schema.simpleString(),
    )
    return BatchAudit(raw_df.schema, row_count or 0, batch_health_df)


def validate_bars(lake: Lake, raw_df: DataFrame) -> ValidationReport:
    """Write valid rows and quarantine invalid rows with their failure reasons, without a shuffle."""
    checked_df = with_failure_reasons(raw_df)
    is_invalid = col("reasons") != ""
    observation = Observation()
    failure_counts = [
        count_if(rule).alias(name) for name, rule in build_validation_rules().items()
    ]
    report = ValidationReport(
        lake.store("quality/clean", checked_df.filter(~is_invalid).drop("reasons")),
        lake.store(
            "quality/quarantine",
            checked_df.filter(is_invalid).observe(observation, *failure_counts),
        ),
        {name: observation.get.get(name, 0) for name in build_validation_rules()},
    )
    log.info("Faults in the raw rows: %s", report.fault_counts)
    return report


def build_company_history(lake: Lake, raw_df: DataFrame) -> Table:
    """Write the dimension table of company names and sectors, and publish it to the catalog."""
    dimension = lake.store(f"dimensions/{COMPANY_TABLE}", build_company_periods(raw_df))
    lake.publish(COMPANY_TABLE, dimension)
    return dimension


def summarise_runs(lake: Lake, raw_df: DataFrame) -> Table:
    """Upsert a summary of each run in ``raw_df``; a daily job passes only the new run."""
    table = Table(
        lake.spark,
        lake.path("audit/run_summaries"),
        _STORED_SUMMARY_SCHEMA,
        ("run_month",),
    )
    summaries_df = run_summaries(raw_df).withColumn(
        "run_month", month_key(col("dataproc"))
    )
    table.upsert(summaries_df, ["dataproc"])
    return table
