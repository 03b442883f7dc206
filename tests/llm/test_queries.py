"""End-to-end tests of the queries and the corpus pipeline on sample and empty tables."""

import zlib
from collections import Counter

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stockwright import templates
from stockwright.llm import queries
from stockwright.llm.__main__ import main
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    WORD_BPE,
    make_documents_df,
    expected_token_bytes,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples

TABLES = ("documents", "labels", "pages", "embeddings")
STATEMENTS = templates.load_sql_files(queries.__package__)
SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
EXPECTED_SCHEMAS = {
    queries.packed_pieces: PIECES_SCHEMA,
    queries.quality_scores: SCORES_SCHEMA,
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.exact_duplicates: (
        "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    ),
    queries.near_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.token_file_index: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.source_mix: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string"
    ),
    corpus_pipeline.run: PIECES_SCHEMA,
}


@pytest.fixture(scope="module")
def no_rows_dir(tmp_path_factory, sample_dir) -> str:
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, no_rows_dir, query
):
    result_df = query(spark, no_rows_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
    assert result_df.collect() == []


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(STATEMENTS[name]).fetchall()
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.packed_pieces])
def test_query_recovers_from_executor_loss(spark, sample_dir, query):
    jsc = spark.sparkContext._jsc
    cached_before = set(jsc.getPersistentRDDs())
    result_df = query(spark, sample_dir)
    expected = collect_tuples(result_df)

    assert set(jsc.getPersistentRDDs()) <= cached_before
    jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "query, table, truth, folds, fold",
    [
        (queries.quality_scores, "labels", "quality", 5, 0),
        (queries.toxicity_scores, "labels", "toxic", 5, 0),
        (queries.languages, "documents", "lang", 4, 2),
    ],
)
def test_predictions_stay_accurate_when_held_out_labels_are_corrupted(
    spark, sample_dir, tmp_path, query, table, truth, folds, fold
):
    tables = {
        name: pd.read_parquet(f"{sample_dir}/{name}.parquet") for name in TABLES[:2]
    }
    labels_pdf = tables[table]
    held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    )
    expected = labels_pdf[held_out].set_index("doc_id")[truth]
    labels_pdf.loc[held_out, truth] = "xx" if truth == "lang" else 1 - labels_pdf[truth]
    for name, pdf in tables.items():
        pdf.to_parquet(tmp_path / f"{name}.parquet")

    result_pdf = (
        query(spark, str(tmp_path)).toPandas().set_index("doc_id").loc[expected.index]
    )
    assert result_pdf.held_out.all() and result_pdf.score.between(0, 1).all()
    assert (
        result_pdf["lang_pred" if truth == "lang" else "predicted"] == expected
    ).mean() >= 0.97


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    sample_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    clean_pdf = sample_pdf.merge(pd.read_parquet(f"{sample_dir}/labels.parquet")).query(
        "toxic == 0"
    )
    first, second, third = (
        clean_pdf.query("quality == 1").text.drop_duplicates().iloc[[0, 9, 19]]
    )
    # The insults are synthetic test data.
    toxic = third + " 1d10t m0r0n $cum"
    injected = [
        first,
        first.encode().upper().decode(),
        second,
        second.replace(" ", "  "),
        toxic,
    ]
    texts = [*EDGE_CASE_DOCS, *enumerate(injected, 20)]
    rows = [(doc_id, text, "ab"[len(text or "") % 2]) for doc_id, text in texts]

    docs = make_documents_df(spark, rows, ", source string")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_documents_df(spark, [], ", source string").dtypes
        stage(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())

    id_counts = [
        Counter(row[0] for row in stage_rows)
        for stage_rows in (rows, *stage_outputs[:3])
    ]
    assert id_counts[0] - id_counts[1] == Counter([24])
    assert id_counts[1] - id_counts[2] == Counter([1, 7, 20])
    assert id_counts[2] - id_counts[3] == Counter([3, 23])
    deduped, mixed, chunks = stage_outputs[2:]
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in stage_rows)
        for stage_rows in (deduped, mixed)
    )
    assert words_after == pytest.approx(words_before, abs=1) and len(mixed) > len(
        {r.text for r in mixed}
    )
    expected_tokens = sum(
        len(expected_token_bytes(WORD_BPE, row.text, 2)) // 4 for row in mixed
    )
    assert sum(chunk.length for chunk in chunks) == expected_tokens


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    main(["nearest_vectors", sample_dir, str(tmp_path / "result")])
    assert set(pd.read_parquet(tmp_path / "result")["rank"]) == set(range(1, 11))
