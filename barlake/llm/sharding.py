"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using only Spark built-ins.

A shard contains the rows whose hash starts with its bit prefix. A bucket splits on its next bit
only while it is oversized, so as the corpus grows, shards within the size limit keep their rows.

The high 32 bits of the hash come from the key and the low 32 bits from the whole row. Rows with the
same key therefore share a shard unless they alone exceed the limit, in which case they split
further. Oversized buckets of rows with identical hashes, such as duplicates, are split into
numbered overflow pages. The directory is a DataFrame and is never collected to the driver.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from barlake.llm.frames import temp_column_name
from barlake.operators.relational import broadcast_if_small, join_null_safe
from barlake.storage.scratch import checkpoint

_BITS_PER_PASS = 8
_LOW_32_MASK = 2**32 - 1


def build_directory(df: DataFrame, max_bytes: int, key: str = "doc_id") -> DataFrame:
    """Return the ``depth``, ``prefix``, ``n_rows`` and ``n_bytes`` of each non-empty bucket.

    Row size is measured as a UTF-8 JSON line. A bucket exceeds ``max_bytes`` only if all its rows
    have the same hash. Each pass over the hashes and sizes resolves eight more prefix bits.
    """
    record = _row_as_json()
    row_sizes = df.select(
        _shard_hash(record, key).alias("hash"), _record_bytes(record).alias("size")
    )
    pending_df = checkpoint(row_sizes)
    depths = range(_BITS_PER_PASS + 1)
    leaf_buckets = []
    while True:
        buckets = checkpoint(_compute_buckets(pending_df, depths, max_bytes))
        leaf_buckets.append(buckets.filter(~col("splits")))
        max_depth = depths[-1]
        oversized_prefixes = buckets.filter(
            col("splits") & (col("depth") == max_depth)
        ).select("prefix")
        if oversized_prefixes.isEmpty():
            return reduce(DataFrame.union, leaf_buckets).drop("splits")
        pending_df = pending_df.withColumn(
            "prefix", _hash_prefix(col("hash"), lit(max_depth))
        )
        pending_df = join_null_safe(
            pending_df, oversized_prefixes, ["prefix"], "left_semi"
        ).drop("prefix")
        depths = range(max_depth + 1, max_depth + _BITS_PER_PASS + 1)


def assign_shards(df: DataFrame, max_bytes: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` (``h`` followed by the prefix bits) and ``n_bytes`` (the row size).

    Every row is returned, and no shard exceeds ``max_bytes`` unless it is a single oversized row.
    Null keys are treated like any other key. Rows with identical hashes that overflow a shard are
    split into pages, suffixed with ``-`` and the page number. Empty input produces no shards.
    """
    df = df.drop("shard", "n_bytes")
    directory = build_directory(df, max_bytes, key)
    overflows = (col("n_bytes") > max_bytes) & (col("n_rows") > 1)
    min_depth, any_overflow = directory.agg(F.min("depth"), bool_or(overflows)).first()

    # The join key (slot) is the first min_depth bits, which all buckets have. Slots hold few buckets.
    bucket_col = temp_column_name()
    hash_col = temp_column_name()
    slot_depth = lit(min_depth or 0)
    slot = call_function("shiftrightunsigned", col("prefix"), col("depth") - slot_depth)
    slots = directory.select(
        "depth", "prefix", slot.alias("slot"), overflows.alias("overflows")
    )
    slots = broadcast_if_small(slots).select(struct("*").alias(bucket_col))
    depth = col(f"{bucket_col}.depth")
    prefix = col(f"{bucket_col}.prefix")
    in_slot = _hash_prefix(col(hash_col), slot_depth) == col(f"{bucket_col}.slot")
    hashed_df = df.withColumns(
        {
            hash_col: _shard_hash(_row_as_json(), key),
            "n_bytes": _record_bytes(_row_as_json()),
        }
    )
    # A left join stops Spark inferring a filter on the hash, which would serialise every row twice.
    joined_df = hashed_df.join(
        slots, in_slot & (_hash_prefix(col(hash_col), depth) == prefix), "left"
    )
    prefix_bits = lpad(F.bin(prefix), depth, "0")
    sharded_df = joined_df.withColumn("shard", concat(lit("h"), prefix_bits))
    if not any_overflow:
        return sharded_df.drop(bucket_col, hash_col)
    needs_paging = col(f"{bucket_col}.overflows")
    regular_df, overflow_df = (
        sharded_df.filter(condition).drop(bucket_col, hash_col)
        for condition in (~needs_paging, needs_paging)
    )
    return regular_df.union(_paginate_buckets(overflow_df, max_bytes))


def write_shards(
    df: DataFrame, output_dir: str, max_bytes: int, key: str = "doc_id"
) -> None:
    """Write each shard of ``assign_shards`` as one Parquet file in ``output_dir/shard=<name>``."""
    sharded_df = assign_shards(df, max_bytes, key)
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(output_dir)


def _row_as_json() -> Column:
    return to_json(struct("*"))


def _record_bytes(record: Column) -> Column:
    return (octet_length(record) + 1).cast("long")


def _shard_hash(record: Column, key: str) -> Column:
    return (
        xxhash64(key)
        .bitwiseAND(~_LOW_32_MASK)
        .bitwiseOR(xxhash64(record).bitwiseAND(_LOW_32_MASK))
    )


def _hash_prefix(row_hash: Column, depth: Column) -> Column:
    return when(
        depth > 0, call_function("shiftrightunsigned", row_hash, 64 - depth)
    ).otherwise(0)


def _compute_buckets(row_sizes: DataFrame, depths: range, max_bytes: int) -> DataFrame:
    """Return buckets at ``depths`` that are the root or whose parent splits, with a ``splits`` flag."""
    deepest_buckets = row_sizes.groupBy(_hash_prefix(col("hash"), lit(depths[-1]))).agg(
        count("*").alias("n_rows"),
        F.sum("size").alias("n_bytes"),
        F.min("hash").alias("least"),
        F.max("hash").alias("greatest"),
    )
    exploded_df = deepest_buckets.withColumn("depth", explode(lit(list(depths))))
    agg_exprs = {
        "n_bytes": F.sum("n_bytes"),
        "least": F.min("least"),
        "greatest": F.max("greatest"),
    }
    buckets = exploded_df.groupBy(
        "depth", _hash_prefix(col("least"), col("depth")).alias("prefix")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )

    def should_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash != max_hash)

    sibling_window = Window.partitionBy("depth", shiftrightunsigned("prefix", 1))
    parent_splits = should_split(
        *(expr.over(sibling_window) for expr in agg_exprs.values())
    )
    flagged_df = buckets.withColumns(
        {
            "exists": parent_splits | (col("depth") == 0),
            "splits": should_split(*map(col, agg_exprs)),
        }
    )
    return flagged_df.filter(col("exists")).select(
        "depth", "prefix", "n_rows", "n_bytes", "splits"
    )


def _paginate_buckets(df: DataFrame, max_bytes: int) -> DataFrame:
    """Split each bucket into pages, numbering its rows separately within each Spark partition."""
    nested_df = df.select(struct("*").alias("row"), "shard", "n_bytes")
    position_cols = {
        "task": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    nested_df = checkpoint(nested_df.withColumns(position_cols))

    shard_window = Window.partitionBy("shard")
    partition_stats = nested_df.groupBy("shard", "task")
    partition_stats = partition_stats.agg(
        count("*").alias("n"), F.max("n_bytes").alias("top")
    ).select(
        "shard",
        "task",
        (F.sum("n").over(shard_window.orderBy("task")) - col("n")).alias("earlier"),
        greatest(floor(max_bytes / F.max("top").over(shard_window)), lit(1)).alias(
            "per_page"
        ),
    )
    row_index = (
        row_number().over(Window.partitionBy("shard", "task").orderBy("serial")) - 1
    )
    page = floor((col("earlier") + row_index) / col("per_page"))
    paged_df = nested_df.join(partition_stats, ["shard", "task"]).withColumn(
        "page", page
    )
    updated_row = col("row").withField("shard", concat_ws("-", "shard", "page"))
    return paged_df.select(updated_row.alias("row")).select("row.*")
