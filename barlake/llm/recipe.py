"""Production settings for the corpus operators, and helpers that fit models with them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, when

from barlake.llm.domains import fit_domains
from barlake.llm.frames import bounded_sample
from barlake.llm.mixing import Mixture, equal_source_weights, fit_mixture
from barlake.llm.toxicity import ToxicityModel, fit_toxicity

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
NEIGHBOURS = 20
QUERY_EVERY = 20
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MINHASH_WORDS = 2
MIN_SIMILARITY = 0.8
VECTOR_CODES = {"parts": 8, "entries": 16, "rounds": 6, "scale": 4096}
BOILERPLATE_DOCUMENTS = 10
SHARD_BYTES = 16 * 2**20

# Data mixture: sample half the corpus tokens without repeating documents. Sources have equal
# weight. High-quality text in lower-resource languages is upweighted at the expense of English
# and of text labelled as low quality.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.48, "de": 0.18, "fr": 0.18, "es": 0.12, LOW_QUALITY: 0.04}
MIX_BUDGET = 0.5
MAX_RATE = 1.0

# Maximum number of labelled documents used to train a classifier.
MAX_LABELLED = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of document ids held out to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(docs, labels.filter(~is_held_out()), MAX_LABELLED)


def sample_labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Sample documents with a ``quality`` label; the domain is the language unless quality is 0."""
    quality_labels = labels.filter(col("quality").isNotNull()).groupBy("doc_id")
    quality_labels = quality_labels.agg(F.min("quality").alias("quality"))
    matched_labels = quality_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = broadcast(bounded_sample(matched_labels, "doc_id", MAX_LABELLED))
    domain = (
        when(col("quality") == 0, LOW_QUALITY).otherwise(col("lang")).alias("domain")
    )
    return (
        docs.select("doc_id", "text", "lang")
        .join(sampled_labels, "doc_id")
        .select("text", domain)
    )


def build_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    classifier = fit_domains(
        sample_labelled_domains(docs, labels), list(DOMAIN_WEIGHTS)
    )
    source_weights = equal_source_weights(docs)
    return fit_mixture(
        docs, classifier, DOMAIN_WEIGHTS, source_weights, MIX_BUDGET, MAX_RATE
    )
