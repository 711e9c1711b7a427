"""Read documents, build their keys, and update their text while preserving other columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
    when,
)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from a directory of corpus tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can read it."""
    return make_valid_utf8(coalesce(text, lit("")))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cleaning the text with :func:`sanitize_text`."""
    return docs.select(_doc_id(), sanitize_text("text").alias("text"))


def digest(text: Column | str) -> Column:
    """Hash text to a 128-bit join key; 64 bits would collide across billions of documents."""
    return unhex(md5(text))


def document_key() -> Column:
    """Build a ``key`` column that distinguishes documents even with duplicate or null ids."""
    return struct(_doc_id(), digest(sanitize_text("text")).alias("digest")).alias("key")


def nest_document(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``doc`` struct to avoid name collisions with intermediate columns."""
    return docs.select(struct("*").alias("doc"), *extra_cols)


def unnest_document(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``doc`` struct, replacing ``text`` and updating ``n_chars`` if present."""
    updated_doc = col("doc").withField("text", col("text"))
    doc_schema = df.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        new_length = length("text").cast(doc_schema["n_chars"].dataType)
        is_unchanged = col("text").eqNullSafe(col("doc.text"))
        n_chars = when(is_unchanged, col("doc.n_chars")).otherwise(new_length)
        updated_doc = updated_doc.withField("n_chars", n_chars)
    return (
        df.select("doc", text.alias("text"))
        .select(updated_doc.alias("doc"))
        .select("doc.*")
    )


def _doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")
