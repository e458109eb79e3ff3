"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables. Its output is materialized in the shared scratch directory for the next stage, so
losing an executor recomputes at most part of one stage. Every stage except the last preserves its
input columns, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from hitparade.llm import exact_dedup, near_dedup, packing, secret_scan, toxicity
from hitparade.llm.corpus import is_held_out, read_corpus
from hitparade.llm.secret_examples import generate_synthetic_findings
from hitparade.sources.scratch import drop_materialized, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null and empty texts are kept."""
    labels = read_corpus(spark, sf_dir, "labels").filter(~is_held_out())
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. Null text is unchanged."""
    model = secret_scan.train_secret_forest(generate_synthetic_findings(spark))
    redacted = secret_scan.redact_secrets(docs, model, path="source")
    return redacted.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; one row per piece, with its position and ids."""
    return packing.explode_sequence_pieces(packing.pack_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(stage_input)
    return docs
