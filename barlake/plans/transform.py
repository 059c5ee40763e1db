"""Transform raw history into the published refined table."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from barlake.functions.dates import run_date_or_today
from barlake.operators.refinement import refine
from barlake.operators.relational import broadcast_if_small
from barlake.plans import ledger
from barlake.schemas import BAR_KEY, INT, declare, create_local_df
from barlake.storage.lake import REFINED_TABLE, Lake
from barlake.storage.scratch import checkpoint
from barlake.storage.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformReport:
    """The schema and count of the rows written, and the raw runs that were excluded."""

    schema: StructType
    row_count: int
    runs_left_out: tuple[int, ...] = ()


def run_transform(
    lake: Lake, run_date: int | None = None, only: Column | None = None
) -> TransformReport:
    """Refine the raw table, optionally filtered by the ``only`` predicate, and publish the result.

    Rows are upserted by trade date and ticker, so reruns are idempotent and a bar removed from the
    raw table remains in the refined table.
    Raises ``TableLockedError`` immediately if another job is writing the refined table.
    """
    run_date = run_date_or_today(run_date)
    with lake.writing(REFINED_TABLE) as lake:
        raw_df = read_published_raw(lake)
        if only is None:
            return _transform(lake, raw_df, run_date)
        return _transform(
            lake, raw_df.filter(only), run_date, ledger.reflected_runs(lake)
        )


def run_committed_transform(
    lake: Lake, run_date: int | None = None, commits: DataFrame | None = None
) -> TransformReport:
    """Refine only committed runs, so readers never see data from incomplete ones.

    ``commits`` lists the runs in a ``dataproc`` column and defaults to the lake's commit markers.
    """
    run_date = run_date_or_today(run_date)
    with lake.writing(REFINED_TABLE) as lake:
        if commits is None:
            commits = create_local_df(
                lake.spark, declare(dataproc=INT), zip(lake.commits())
            )
        raw_df = read_published_raw(lake)
        commit_flags_df = commits.select(
            "dataproc", lit(True).alias("committed")
        ).distinct()
        runs = sorted(
            raw_df.select("dataproc")
            .distinct()
            .join(commit_flags_df, "dataproc", "left")
            .collect()
        )
        uncommitted_runs = tuple(run.dataproc for run in runs if not run.committed)
        if uncommitted_runs:
            log.warning(
                "Leaving out %d uncommitted runs: %s",
                len(uncommitted_runs),
                uncommitted_runs,
            )
        is_committed = col("dataproc").isin(
            [run.dataproc for run in runs if run.committed]
        )
        return replace(
            _transform(lake, raw_df.filter(is_committed), run_date),
            runs_left_out=uncommitted_runs,
        )


def read_published_raw(lake: Lake) -> DataFrame:
    """Read the raw table through the catalog, including partitions added by other sessions."""
    if not lake.raw.exists():
        raise FileNotFoundError(f"There is no raw table at {lake.raw.location}")
    lake.publish_raw()
    return lake.scan_raw()


def upsert_refined(lake: Lake, df: DataFrame) -> TransformReport:
    """Upsert refined rows by trade date and ticker, then publish the table."""
    with lake.writing(REFINED_TABLE) as lake:
        return _publish_refined(lake, df, lake.refined.upsert(df, BAR_KEY))


def _transform(
    lake: Lake,
    raw_df: DataFrame,
    run_date: int,
    previous_runs: dict[int, int] | None = None,
) -> TransformReport:
    """Refine and write ``raw_df``, merging only if its trade dates have stored bars it lacks."""
    refined = lake.refined
    refined_df = refine(raw_df, run_date)
    run_checksums = (
        ledger.compute_run_checksums(lake, raw_df) if lake.raw.partition_by else None
    )
    keys_df = raw_df.select(*BAR_KEY)
    partitions_to_merge = refined.partly_covered(keys_df)
    if not partitions_to_merge:
        row_count = refined.replace_partitions(refined_df)
    elif set(BAR_KEY) <= set(refined.partition_by):
        row_count = refined.upsert(refined_df, BAR_KEY)
    else:
        row_count = _merge(refined, refined_df, keys_df, partitions_to_merge)
    if run_checksums is not None:
        ledger.record_refined_runs(lake, (previous_runs or {}) | run_checksums)
    return _publish_refined(lake, refined_df, row_count)


def _merge(
    refined: Table, updates_df: DataFrame, keys_df: DataFrame, dates: list[int]
) -> int:
    """Upsert rows whose keys are known in advance and return the upserted row count.

    Only the ``dates`` partitions have stored rows to retain. These are unioned with the new rows
    before clustering, so neither side is shuffled by date twice.
    """
    upsert_keys_df = checkpoint(keys_df.filter(col("datatrade").isin(dates)).distinct())
    stored_df = refined.read_partitions(dates)
    retained_df = stored_df.join(
        broadcast_if_small(upsert_keys_df), list(BAR_KEY), "left_anti"
    )
    retained_count = retained_df.count()
    return refined.swap_partitions(updates_df.unionByName(retained_df)) - retained_count


def _publish_refined(lake: Lake, df: DataFrame, row_count: int) -> TransformReport:
    lake.publish_refined()
    log.info("Refined %d rows with schema %s", row_count, df.schema.simpleString())
    return TransformReport(df.schema, row_count)
