"""Convert raw documents to token ids: filter, deduplicate lines and documents, mix sources, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve the input columns. Empty input produces empty output, and columns that a stage doesn't read pass through
unchanged, regardless of their names and values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from offerlens.llm import jobs, lines, mixing, near_duplicates, pieces, quality
from offerlens.session import build_session
from offerlens.workspace import drop_materialized, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones. There is no maximum length.

    Rows are evaluated independently, so duplicate rows are either all kept or all dropped.
    """
    return quality.drop_rejected(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last document, and recompute ``n_chars``.

    No rows are dropped, including duplicates, rows with null text and rows whose lines are all removed.
    """
    cleaned = lines.drop_common_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates, regardless of text length.

    Null and blank texts form a single cluster. Rows with a null id are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights by dropping, keeping or duplicating whole documents.

    Null is treated as its own source, texts with no words are dropped, and duplicate rows count as separate documents.
    """
    return mixing.mix_documents(docs, jobs.training_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids`` (with EOS), ``n_tokens`` and ``ends`` (token end byte offsets).

    ``decoded_sha256`` is the digest of the decoded ids, which consumers can use to verify their tokenizer.
    Null or empty text yields only the EOS id, and a document duplicated by source mixing is encoded twice.
    """
    encoded = pieces.encode_pieces(docs, jobs.PIECE_MODEL, add_eos=True, decode=True)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", "ids", n_tokens, "ends", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = jobs.read_corpus(spark, sf_dir)
    for stage_index, (name, stage_fn) in enumerate(STAGES):
        previous = docs
        docs = materialize(stage_fn(spark, docs, sf_dir), name)
        if stage_index:
            drop_materialized(previous)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the new Parquet folder for the encoded documents"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)
