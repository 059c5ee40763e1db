"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

import uuid
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

# Word delimiters and line padding: space, tab and the four ASCII line breaks.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add struct fields as top-level columns, evaluating the struct only once."""
    temp_name = temp_column_name()
    fields = {name: col(temp_name)[name] for name in field_names}
    return df.withColumn(temp_name, struct).withColumns(fields).drop(temp_name)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Enrich ``df`` with the non-key columns of ``lookup_df`` using a null-safe join.

    ``join_keys`` maps lookup column names to expressions on ``df``. A shuffle hash join with the
    narrow lookup table as the build side avoids sorting the wide rows.
    """
    aliases = {name: temp_column_name() for name in lookup_df.columns}
    condition = reduce(
        and_, [key.eqNullSafe(col(aliases[name])) for name, key in join_keys.items()]
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases).hint("shuffle_hash"), condition, how
    )
    value_cols = {
        name: col(alias) for name, alias in aliases.items() if name not in join_keys
    }
    return joined_df.withColumns(value_cols).drop(*aliases.values())


def uniform(key: Column, seed: int) -> Column:
    """Return a deterministic pseudo-random value in [0, 1) based only on the key and seed."""
    return shiftrightunsigned(xxhash64(key, lit(seed)), 11) / 2**53


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Return a deterministic uniform sample of at most ``max_rows`` rows by hashing ``key``."""
    random_value = uniform(col(key), seed)
    # Pre-filter so that each task does not contribute a full-size sample to the global limit.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value, key).limit(max_rows)


def top_k_per_query(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` scores per query, ranked from 1, with ties going to the smaller id.

    Spark limits each task's output to ``k`` rows per query before the shuffle.
    """
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = scored_df.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(col("rank") <= k)
