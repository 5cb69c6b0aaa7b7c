"""Tests for the corpus queries and pipeline, run against the generated sample tables."""

from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelkin.llm import queries, queries_sql
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import input_path, read_input
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_text,
    collect_row_counts,
    split_words,
)
from tests.llm.test_near_dedup import brute_force_duplicate_clusters
from tests.llm.test_secret_scan import find_pattern_spans


def read_document_texts(data_dir: str) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(input_path(data_dir, "documents")).to_pylist()
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, queries_sql.BASE_QUALITY_MEASURES),
        (queries.url_verdicts, queries_sql.LISTED_URL_RULES),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["quality", "urls", "archives"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement):
    expected = run_sql(statement, sample_dir)
    assert_same_rows(
        query(spark, sample_dir).select(*expected.column_names).toArrow(), expected
    )


def test_ngram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, tmp_path
):
    ids, texts = zip(*read_document_texts(sample_dir))
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tmp_path / "documents.parquet"
    )
    folds = pa.table(
        {"doc_id": ids, "held_out": [crc32(b"%d" % doc_id) % 7 == 2 for doc_id in ids]}
    )
    pq.write_table(folds, tmp_path / "folds.parquet")
    expected = run_sql(queries_sql.UNIGRAM_SCORES, tmp_path)
    scored_df = materialize(queries.language_model_scores(spark, sample_dir))
    assert_same_rows(scored_df.select(*expected.column_names).toArrow(), expected)
    assert (
        scored_df.where("held_out").agg(F.sum("score") > F.sum("base_score")).first()[0]
    )


def test_near_duplicates_match_brute_force(spark, sample_dir):
    clusters_df = queries.near_duplicate_documents(spark, sample_dir).drop("kept")
    assert collect_row_counts(clusters_df) == brute_force_duplicate_clusters(
        read_document_texts(sample_dir)
    )


def test_secret_spans_include_all_pattern_matches(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, sample_dir).collect()
    }
    for doc_id, text in read_document_texts(sample_dir):
        expected = [
            ":".join(map(str, span)) for span in find_pattern_spans(text, group=0)
        ]
        assert [
            span
            for span in rows_by_id[doc_id].spans.split(",")
            if span and "random" not in span
        ] == expected
        assert rows_by_id[doc_id].n_assign + rows_by_id[doc_id].n_access + rows_by_id[
            doc_id
        ].n_hex == len(expected)


def test_assignment_secret_spans_start_at_key_name(spark, tmp_path):
    # These are dummy credentials.
    text = f'😀 Token = "{"ab12" * 6}" secret=short AKIA{"Z" * 16} passwd:abcdef'
    pq.write_table(
        pa.table({"doc_id": [1], "text": [text]}), tmp_path / "documents.parquet"
    )
    (row,) = queries.secret_spans(spark, str(tmp_path)).collect()
    assert (row.n_assign, row.n_access, row.n_hex) == (2, 1, 1)
    assert (
        row.base_sha256
        == sha256(b"assign:2:35,hex:11:35,access:50:70,assign:71:84").hexdigest()
    )


def test_quality_verdicts_agree_with_held_out_labels(spark, sample_dir):
    labeled_df = queries.quality_verdicts(spark, sample_dir).join(
        read_input(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        labeled_df.where("n_words >= 50")
        .agg(F.avg(F.expr("int(kept = (quality = 1))")))
        .first()[0]
        >= 0.97
    )


def test_each_pipeline_stage_applies_its_transformation(spark):
    clean_rows = [(100 + seed, generate_text(100 + seed)) for seed in range(20)]
    # This is a dummy password.
    dirty_rows = [
        (200, generate_text(200).upper()),
        (201, replace_random_words(clean_rows[0][1], 1, 0)),
        (202, f"{generate_text(202)} password=hunter22"),
    ]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *clean_rows, *dirty_rows]
    ).withColumn("n_chars", F.lit(None).cast("long"))
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    _, filtered_df, deduplicated_df, redacted_df, packed_df = results

    assert (
        filtered_df.dtypes
        == deduplicated_df.dtypes
        == redacted_df.dtypes
        == docs_df.dtypes
    )
    assert set(
        collect_row_counts(docs_df, "doc_id")
        - collect_row_counts(filtered_df, "doc_id")
    ) == {(n,) for n in [*range(8), None, 200]}
    assert collect_row_counts(filtered_df, "doc_id") - collect_row_counts(
        deduplicated_df, "doc_id"
    ) == {(20,): 1, (201,): 1}
    changed_rows = collect_row_counts(
        redacted_df, "doc_id", "text"
    ) - collect_row_counts(deduplicated_df, "doc_id", "text")
    assert list(changed_rows) == [(202, f"{generate_text(202)} password=[SECRET]")]
    assert redacted_df.where("NOT n_chars <=> length(text)").isEmpty()
    assert packed_df.agg(F.sum("n_tokens")).first()[0] == sum(
        len(split_words(row.text)) + 1 for row in redacted_df.collect()
    )


def test_pipeline_handles_empty_input(spark, sample_dir, tmp_path):
    pq.write_table(
        pq.read_table(input_path(sample_dir, "documents"))[:0],
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
