"""Remove boilerplate lines shared by many documents, such as menus and footers, using only built-in functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    zeroifnull,
)

from offerlens.functions.expressions import materialize_column, let
from offerlens.llm.columns import WHITE_SPACE, fingerprint, text_or_empty, pack_row
from offerlens.operators.skew import join_summary
from offerlens.workspace import materialize

MIN_LENGTH = 20
MIN_DOCUMENTS = 3


def dedup_lines(
    docs_df: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove common lines and return each row's ``doc_id``, cleaned ``text``, original ``n_lines`` and ``n_dropped``.

    Text is split on line feeds. Lines are compared after trimming whitespace and lowercasing ASCII letters. A
    normalized line is common if it has at least ``min_length`` characters and occurs in at least ``min_documents``
    documents. It is kept only in the document with the largest id, so the corpus loses no distinct content.

    A null or empty text counts as one empty line and is returned as an empty string. A text that loses all its
    lines is also returned empty. Runtime is linear in text length. Rows that share an id count as one document but
    are returned separately; a null id sorts lowest. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    cleaned_df = _remove_common_lines(
        docs_df.select("doc_id", "text"), min_length, min_documents
    )
    return cleaned_df.select(
        "row.doc_id", col("kept_text").alias("text"), "n_lines", "n_dropped"
    )


def drop_common_lines(
    docs_df: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Clean ``text`` as in ``dedup_lines``, preserving all rows and columns and leaving null texts null."""
    text = when(col("row.text").isNotNull(), col("kept_text"))
    cleaned_df = _remove_common_lines(docs_df, min_length, min_documents)
    return cleaned_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _row_key() -> Column:
    return fingerprint("doc_id", "text").alias("row_key")


def _remove_common_lines(
    docs_df: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Remove common lines by joining in their positions. Only hashes are counted, so texts shuffle at most once."""
    positions_df = _find_positions_to_drop(
        materialize(_hash_lines(docs_df, min_length), "line_hashes"), min_documents
    )
    joined_df = docs_df.select(pack_row(), _row_key()).join(
        materialize(positions_df, "line_drops"), "row_key", "left"
    )
    text = text_or_empty("row.text")

    def rebuild_text(lines: Column) -> Column:
        retained_positions = array_except(
            sequence(lit(0), size(lines) - 1), "positions"
        )
        return array_join(
            transform(retained_positions, lambda position: lines[position]), "\n"
        )

    return joined_df.select(
        "row",
        when(col("positions").isNull(), text)
        .otherwise(let(split(text, "\n"), rebuild_text))
        .alias("kept_text"),
        (octet_length(text) - octet_length(replace(text, lit("\n"))) + 1)
        .cast("long")
        .alias("n_lines"),
        zeroifnull(array_size("positions")).cast("long").alias("n_dropped"),
    )


def _hash_lines(docs_df: DataFrame, min_length: int) -> DataFrame:
    """Return the position and hash of every normalized line with at least ``min_length`` characters."""
    line = col("stripped")
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    normalized_line = when(length(line) == octet_length(line), lower(line)).otherwise(
        translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    # The generator in ``materialize_column`` prevents the row key from being recomputed for every line.
    keyed_df = docs_df.select(
        "doc_id", "text", materialize_column(_row_key()).alias("row_key")
    )
    return (
        keyed_df.select(
            "doc_id",
            "row_key",
            posexplode(split("text", "\n")).alias("position", "line"),
        )
        .withColumn("stripped", materialize_column(btrim("line", lit(WHITE_SPACE))))
        .filter(length(line) >= min_length)
        .select(
            "doc_id",
            "row_key",
            "position",
            fingerprint(normalized_line).alias("line_hash"),
        )
    )


def _find_positions_to_drop(lines_df: DataFrame, min_documents: int) -> DataFrame:
    common_df = (
        lines_df.select("line_hash", "doc_id")
        .distinct()
        .groupBy("line_hash")
        .agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(col("documents") >= min_documents)
    )
    duplicates_df = join_summary(lines_df, common_df, ["line_hash"]).filter(
        ~col("doc_id").eqNullSafe(col("keeper"))
    )
    return duplicates_df.groupBy("row_key").agg(
        collect_set("position").alias("positions")
    )
