"""Predefined queries that apply each operator to a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from hitparade.llm import (
    exact_dedup,
    near_dedup,
    packing,
    secret_scan,
    sentence_pieces,
    token_counts,
    toxicity,
    warc,
    warc_writing,
)
from hitparade.llm.corpus import is_held_out, read_corpus
from hitparade.llm.secret_examples import generate_synthetic_findings
from hitparade.sources.scratch import scratch_folder

EXACT_DUPLICATES_SQL = """
    SELECT doc_id,
           max(doc_id) OVER copies AS keep_id,
           count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy to keep: the largest id among documents with the same text."""
    return exact_dedup.exact_duplicates(
        read_corpus(spark, data_dir, "documents"), keep="largest"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    sequences = packing.pack_documents(read_corpus(spark, data_dir, "documents"))
    return packing.explode_sequence_pieces(sequences).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalise and index them, and read the pages back."""
    scratch_dir = scratch_folder(spark, "archives")
    warc_writing.write_archives(
        read_corpus(spark, data_dir, "pages"), f"{scratch_dir}/monolithic"
    )
    report = warc.normalise_archives(
        spark, f"{scratch_dir}/monolithic", f"{scratch_dir}/seekable"
    )
    if failure := report.filter("error IS NOT NULL").first():
        raise OSError(f"{failure.source} cannot be read back: {failure.error}")
    return warc.extract_page_captures(
        warc.read_records(spark, f"{scratch_dir}/seekable")
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with each length's quantile and truncated token total."""
    return token_counts.compute_length_histogram(
        read_corpus(spark, data_dir, "documents")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return near_dedup.find_near_duplicates(read_corpus(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in the documents using a random forest trained on synthetic findings."""
    forest = secret_scan.train_secret_forest(generate_synthetic_findings(spark))
    return secret_scan.find_secrets(
        read_corpus(spark, data_dir, "documents"), forest, "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and offending sentences, with 20% held out of training."""
    documents = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    scores = toxicity.score_toxicity(
        documents, toxicity.train_toxicity(documents, labels)
    )
    held_out = is_held_out().alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted", "offending")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, piece count and decoded text."""
    documents = read_corpus(spark, data_dir, "documents")
    encoded = sentence_pieces.encode_pieces(documents, round_trip=True)
    return encoded.withColumn("n_pieces", size("ids").cast("long"))
