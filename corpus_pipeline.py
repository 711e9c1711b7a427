"""Build training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage is checkpointed to Parquet, so losing an executor recomputes at most part of one stage.
All stages except the last preserve the schema of ``documents``, including any extra columns.

Null or blank text is scored like any other text. If it passes the quality filter, later stages
leave it unchanged, and any whitespace is packed with an end token. Exact duplicate rows are removed
during near-deduplication, and null ids sort last. Empty input produces empty output, and the
quality filter rejects nothing when there are no labels.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from keelwatch.llm import credentials, lines, minhash, packing, quality, queries
from keelwatch.llm.corpus import read_corpus
from keelwatch.session import get_or_create_session
from keelwatch.sources.scratch import materialize, workspace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Decorate a stage to cap the session's Arrow batch size at ``BATCH_BYTES``.

    All stages share the executors' Python workers, whose memory grows with the largest batch they
    process. Stages are evaluated lazily, so the setting stays until :func:`run` restores it.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    model = quality.train_quality_model(docs, queries.training_labels(spark, sf_dir))
    return quality.keep_quality(docs, model)


@_with_arrow_batch_limit
def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left empty.

    Lines match within an edit distance of one per ten characters, regardless of length. Edited
    lines of a near-duplicate document must be removed too, because on their own they would no
    longer match the original document.
    """
    return lines.drop_duplicate_lines(docs)


@_with_arrow_batch_limit
def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return minhash.drop_near_duplicates(docs)


@_with_arrow_batch_limit
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every detected secret with a placeholder."""
    return credentials.redact_secrets(docs, credentials.learn_formats(docs))


@_with_arrow_batch_limit
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk with its assigned sequence and offset."""
    return packing.pack_chunks(
        queries.tokenize_and_chunk(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    original_batch_bytes = spark.conf.get(_BATCH_BYTES_CONF)
    try:
        with workspace(spark, "pipeline") as checkpoint:
            for _, stage in cleaning_stages:
                docs = checkpoint(stage(spark, docs, sf_dir))
            return materialize(last_stage(spark, docs, sf_dir), last_name)
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, original_batch_bytes)


def main() -> None:
    """Run the pipeline and write one row per padded sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    packed = run(get_or_create_session(), arguments.data)
    sequences = packing.assemble_sequences(
        packed, queries.SEQUENCE_TOKENS, pad_id=queries.END_ID
    )
    sequences.write.parquet(arguments.output)


if __name__ == "__main__":
    main()
