"""Queries that run each corpus operator on a full input table with the production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    format_string,
    lit,
    lower,
    sha2,
    size,
    transform,
    when,
)

from barlake.llm import (
    backoff_lm,
    bpe,
    exact_search,
    learned_search,
    line_dedup,
    minhash,
    recipe,
    sharding,
    simhash,
    token_files,
    toxicity,
    vector_codes,
)
from barlake.llm.recipe import read_table
from barlake.llm.tokenizer_files import tokenizer_path
from barlake.operators.relational import join_null_safe
from barlake.storage.scratch import new_scratch_path


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, tokenizer_path(recipe.TOKENIZER)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top-k neighbours by integer inner product, quantising to 1/64 steps."""

    def quantise(value: Column) -> Column:
        # floor() would convert NaN and infinity to integers, but such vectors must be excluded.
        return when(F.abs(value) < float("inf"), floor(64 * value.cast("double")))

    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", transform("embedding", quantise).alias("embedding")
    )
    index_dir = new_scratch_path(spark, "vector-index")
    exact_search.write_index(vectors, index_dir)
    neighbours = exact_search.top_k(
        _select_query_vectors(vectors), index_dir, recipe.NEIGHBOURS
    )
    return neighbours.withColumn("score", col("score").try_cast("long"))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram score and perplexity, using leave-one-out counts."""
    return backoff_lm.score_corpus(read_table(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate nearest neighbours from learned partitions, with the measured recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = learned_search.build_index(vectors)
    return learned_search.search_nearest(
        index, _select_query_vectors(vectors), recipe.NEIGHBOURS
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    clusters = simhash.near_duplicate_classes(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_DISTANCE
    )
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-bounded shards and read back their shard assignments."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "shards")
    sharding.write_shards(docs, output_dir, recipe.SHARD_BYTES)
    return spark.read.schema("doc_id long, n_bytes long, shard string").parquet(
        output_dir
    )


def common_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts and a digest of its cleaned text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_common_lines(docs, recipe.BOILERPLATE_DOCUMENTS)
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count in the target mixture.

    Every row also includes the number of unmet targets and the largest relative deviation.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    mixture = recipe.build_mixture(docs, labels)
    domains = enumerate(recipe.DOMAIN_WEIGHTS)
    posteriors = {f"p_{name}": col("posteriors")[i] for i, name in domains}
    fit_metrics = {
        name: lit(getattr(mixture, name)) for name in ("unmet_targets", "worst_miss")
    }
    return mixture.rates.withColumns(posteriors | fit_metrics).drop("posteriors")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without held-out labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = recipe.train_toxicity_model(docs, labels)
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to compressed shards; return each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_tokens(
        docs, output_dir, tokenizer_path(recipe.TOKENIZER), recipe.END_ID
    )
    stored_docs = token_files.read_documents(spark, output_dir, as_bytes=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's code, squared error, per-label total error and the codebook digest."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    compression = vector_codes.compress_vectors(vectors, **recipe.VECTOR_CODES)
    label_errors = compression.codes.groupBy("label").agg(
        F.sum("error").alias("label_error")
    )
    return join_null_safe(compression.codes, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(compression.codebooks.sha256()).alias("codebooks_sha256"),
    )


def minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of word bigrams and flag the ones to keep."""
    docs = read_table(spark, data_dir, "documents")
    clusters = minhash.cluster_near_duplicates(
        docs, recipe.MINHASH_WORDS, recipe.MIN_SIMILARITY
    )
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % recipe.QUERY_EVERY == 0)
