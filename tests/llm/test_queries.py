"""Test the built-in queries and the corpus pipeline on the sample tables."""

import duckdb
import pytest

import corpus_pipeline
from keelwatch.llm import bpe, definitions, queries
from keelwatch.llm.corpus import read_corpus
from keelwatch.llm.vocabulary import load_vocabulary
from keelwatch.sources.scratch import materialize
from tests.helpers import assert_same_table, row_multiset, make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tables(samples):
    return str(samples / "sf0.01")


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.nearest_vectors, definitions.NEAREST_VECTORS_SQL),
        (queries.near_duplicate_components, definitions.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.substring_dedup, definitions.SUBSTRING_DEDUP_SQL),
        (queries.source_divergence, definitions.SOURCE_DIVERGENCE_SQL),
    ],
    ids=[
        "nearest_vectors",
        "near_duplicate_components",
        "substring_dedup",
        "source_divergence",
    ],
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
        assert_same_table(query(spark, tables), connection.sql(sql).to_arrow_table())


def test_quality_predictions_are_accurate_on_held_out_labels(spark, tables):
    held_out_df = queries.quality_scores(spark, tables).where("held_out")
    eval_pdf = held_out_df.join(
        read_corpus(spark, tables, "labels"), "doc_id"
    ).toPandas()
    assert len(eval_pdf) > 50 and (eval_pdf.predicted == eval_pdf.quality).mean() > 0.97
    assert not set(eval_pdf.doc_id) & set(
        row_multiset(queries.training_labels(spark, tables), "doc_id")
    )


def test_each_pipeline_stage_transforms_its_input(spark, tables):
    labelled_df = read_corpus(spark, tables).join(
        read_corpus(spark, tables, "labels"), "doc_id"
    )
    high_quality_df = labelled_df.where("quality = 1 AND n_chars > 3000")
    words = high_quality_df.orderBy("doc_id").first().text.split()[::-1]
    # Synthetic documents to inject into the corpus. The password is fake.
    injected_docs = {
        5001: " ".join(words[:200]),
        5002: " ".join(words[:200]) + "x\n" + " ".join(words[200:300]),
        5003: " ".join(words[:100]) + "\n" + " ".join(words[100:197]),
        5004: " ".join(words[300:400]) + " password=made-up",
        5005: " | ".join(words),
    }
    docs = read_corpus(spark, tables).unionByName(
        make_df(
            spark, "doc_id long, text string", [*injected_docs.items(), *EDGE_CASE_ROWS]
        ),
        allowMissingColumns=True,
    )
    stage_dfs = [with_clashing_columns(docs)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], tables), name))

    *filtered_dfs, packed_df = stage_dfs
    assert all(df.dtypes == stage_dfs[0].dtypes for df in filtered_dfs)
    texts_by_stage = [
        dict(list(row_multiset(df.where("doc_id > 5000"), "doc_id", "text")))
        for df in filtered_dfs
    ]
    assert [len(texts) for texts in texts_by_stage] == [5, 4, 4, 3, 3]
    assert texts_by_stage[-1] == {
        5001: injected_docs[5001],
        5002: " ".join(words[200:300]),
        5004: injected_docs[5004].replace("made-up", "[SECRET]"),
    }
    encoded_df = bpe.encode_per_batch(filtered_dfs[-1], load_vocabulary())
    tokens_df = encoded_df.selectExpr("doc_id", "posexplode(array_append(ids, 0))")
    chunk_tokens_df = packed_df.selectExpr("doc_id", "start", "posexplode(ids)")
    unpacked_df = chunk_tokens_df.selectExpr("doc_id", "int(start + pos)", "col")
    assert (
        tokens_df.count() == unpacked_df.count()
        and tokens_df.exceptAll(unpacked_df).isEmpty()
    )


def test_pipeline_drops_near_duplicates_before_packing(spark, tmp_path):
    lines = [random_text(seed, 80).split() for seed in range(1, 6)]
    edited_lines = [
        [*words[:40], "replaced", *words[41:]] for words in lines[:3]
    ] + lines[3:]
    texts = [
        "\n".join(map(" ".join, doc_lines)) for doc_lines in (lines, edited_lines)
    ] + [random_text(9, 80)]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert set(row_multiset(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")) == {
        0,
        2,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, "a text"), (2, "a text")]], ids=["empty", "copies"]
)
def test_pipeline_runs_without_labels(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert set(row_multiset(packed_df, "doc_id")) == {doc_id for doc_id, _ in rows[:1]}


def test_cli_writes_padded_sequences_and_restores_session_config(
    spark, tmp_path, monkeypatch
):
    documents(spark, [(1, "a text"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), str(tmp_path / "packed")]
    )
    spark.conf.unset(corpus_pipeline._BATCH_BYTES_CONF)
    original_batch_bytes = spark.conf.get(corpus_pipeline._BATCH_BYTES_CONF)
    corpus_pipeline.main()
    (sequence,) = spark.read.parquet(str(tmp_path / "packed")).collect()
    assert (sorted(sequence.doc_ids), len(sequence.ids)) == (
        [1, 2],
        queries.SEQUENCE_TOKENS,
    )
    assert spark.conf.get(corpus_pipeline._BATCH_BYTES_CONF) == original_batch_bytes
