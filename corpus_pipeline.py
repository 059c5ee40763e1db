"""Convert raw documents to token ids: filter, clean, deduplicate, resample and tokenize.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the ``labels`` table. All stages except the last preserve their input columns. Every stage returns
an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from barlake.llm import bpe, line_dedup, mixing, recipe, simhash, toxicity
from barlake.llm.frames import temp_column_name
from barlake.llm.recipe import read_table
from barlake.llm.tokenizer_files import tokenizer_path
from barlake.storage import files
from barlake.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

FINISHED = "_FINISHED"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    model = recipe.train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that occur in many documents and recompute ``n_chars`` if present.

    No documents are dropped. Null texts and texts with no remaining lines become empty strings.
    """
    cleaned_df = line_dedup.without_common_lines(docs, recipe.BOILERPLATE_DOCUMENTS)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the target token share of each source and domain.

    The target for a null source is 0, unless every source is null. Null and empty texts are sampled
    like any other, and rows with the same id and source are kept or dropped together.
    """
    return mixing.resample(
        docs, recipe.build_mixture(docs, read_table(spark, data_dir, "labels"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, a token count and the SHA-256 of the decoded text.

    Null and empty texts produce no token ids. All rows and all other columns are preserved.
    """
    backup_col = temp_column_name()
    docs = docs.withColumnRenamed("decoded", backup_col)
    encoded_df = bpe.round_trip(docs, tokenizer_path(recipe.TOKENIZER))
    derived_cols = {
        "n_tokens": size("ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return (
        encoded_df.withColumns(derived_cols)
        .drop("text", "decoded")
        .withColumnRenamed(backup_col, "decoded")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each output under ``folder`` and reading it back.

    ``folder`` defaults to a new scratch directory in the session's shared directory. Pass the folder
    of an interrupted run to resume from its first incomplete stage. That stage's partial output is
    left untouched; retries write to ``<stage>-2``, ``<stage>-3`` and so on.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = folder or new_scratch_path(spark, "corpus")
    resuming = True
    for name, stage in STAGES:
        *attempt_dirs, output_dir = _list_attempt_folders(spark, f"{folder}/{name}")
        resuming = (
            resuming
            and attempt_dirs
            and files.exists(spark, f"{attempt_dirs[-1]}/{FINISHED}")
        )
        if resuming:
            log.info("Keeping the finished stage in %s", attempt_dirs[-1])
            docs = spark.read.parquet(attempt_dirs[-1])
            continue
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(output_dir)
        files.touch(spark, f"{output_dir}/{FINISHED}")
        docs = spark.read.schema(result_df.schema).parquet(output_dir)
    return docs


def _list_attempt_folders(spark: SparkSession, first: str) -> list[str]:
    """Return a stage's existing attempt folders, followed by the path for the next attempt."""
    folders = [first]
    while files.exists(spark, folders[-1]):
        folders.append(f"{first}-{len(folders) + 1}")
    return folders


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="gets a table for each stage; name it again to resume"
    )
    paths = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        paths.data,
        paths.output,
    )
