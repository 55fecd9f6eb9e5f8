"""Jobs that apply a corpus operator to a full table in a data directory, returning one summary row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    element_at,
    length,
    lit,
    sha2,
    size,
)

from offerlens.llm import (
    embeddings,
    licenses,
    lines,
    mixing,
    near_duplicates,
    pieces,
    quality,
    sharding,
    warc,
)
from offerlens.llm.columns import utf8
from offerlens.llm.token_counts import count_tokens
from offerlens.operators.skew import join_summary
from offerlens.sources.tables import table_location
from offerlens.workspace import new_scratch_location, materialize

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``pages`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(table_location(data_dir, table))


def training_mix(docs: DataFrame) -> mixing.MixConfig:
    """Build the default mix: round-robin source weights of 3, 1 and 2, a 1.5x corpus budget, and at most two epochs."""
    return mixing.mix_sources(
        docs, mixing.round_robin_weights([3, 1, 2]), budget=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mix samples from each document, along with its source's target size."""
    documents = training_mix(read_corpus(spark, data_dir)).documents
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and rule results per document. ``base_failed`` flags short or repetitive documents."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (col("n_words") < 20) | (
        100 * col("n_repeat_words") > 30 * col("n_words")
    )
    evaluated = quality.apply_rules(read_corpus(spark, data_dir), measures=metric_cols)
    return evaluated.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document, with the position and text of every notice."""
    scanned = licenses.scan_licenses(read_corpus(spark, data_dir))
    license_names = array_join(array_sort(array_distinct("notices.license")), ",")
    return scanned.select(
        "doc_id",
        size("notices").alias("n_notices"),
        license_names.alias("licenses"),
        "notices",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common lines removed from each document and compute the SHA-256 of the remaining text."""
    cleaned = lines.dedup_lines(read_corpus(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and mark the first in each cluster as kept."""
    return near_duplicates.cluster_near_duplicates(read_corpus(spark, data_dir))


def shard_documents(
    spark: SparkSession, data_dir: str, *, n_shards: int = 40
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts.

    ``law`` is the balancing strategy. Assignments are recomputed for each shard count, so ``grown_shard`` is null.
    """
    return sharding.assign_shards(read_corpus(spark, data_dir), n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95, and mark the first in each cluster as kept."""
    return embeddings.cluster_embeddings(read_corpus(spark, data_dir, "embeddings"))


def archive_pages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each page's payload metadata."""
    output_dir = output or new_scratch_location(spark, "archives")
    warc.write_warc(read_corpus(spark, data_dir, "pages"), output_dir)
    metadata_cols = [
        col("page_id").try_cast("long").alias("page_id"),
        "record_type",
        coalesce("refers_to", "record_id").alias("stored_in"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    ]
    records = materialize(
        warc.read_warc(spark, output_dir, metadata_cols), "archived_pages"
    )
    responses = records.filter(col("record_type") == "response")
    originals = responses.select(
        "stored_in",
        "payload_bytes",
        "payload_digest",
        col("page_id").alias("refers_to"),
    )
    revisits = records.filter(col("record_type") == "revisit").select(
        "page_id", "record_type", "stored_in"
    )
    pages = responses.unionByName(
        join_summary(revisits, originals, ["stored_in"], "left"),
        allowMissingColumns=True,
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode each text with an EOS id and decode it, returning digests of both results and the tokens' byte span."""
    encoded = pieces.encode_pieces(
        read_corpus(spark, data_dir), model, add_eos=True, decode=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        (element_at("ends", -1) - element_at("starts", 1))
        .cast("long")
        .alias("spanned_bytes"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, model: str = WORD_MODEL, limit: int = 2048
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context length of ``limit`` tokens."""
    return count_tokens(read_corpus(spark, data_dir), model).select(
        "doc_id",
        length(utf8()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )
