"""Validate corpus queries on the sample tables against reference SQL, brute force and held-out labels."""

import duckdb
import pytest

from spendline.catalog import get_reference_sql
from spendline.llm import queries
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def database(sample_folder):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{sample_folder}/{table}.parquet").create_view(
                table
            )
        yield connection


@pytest.mark.parametrize(
    "query",
    [queries.jaccard_join, queries.substring_dedup],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql(spark, sample_folder, database, query):
    result = query(spark, sample_folder)
    expected = database.sql(get_reference_sql(query))
    assert result.columns == expected.columns
    assert_same_rows(collect_rows(result), expected.fetchall())


def test_links_all_vector_pairs_meeting_similarity_threshold(spark, tmp_path, database):
    # The sample has no near-duplicate vectors, so add a copy of each with two components zeroed.
    vectors = database.sql(
        """SELECT vec_id, embedding, label FROM embeddings
        UNION ALL SELECT -1 - vec_id, [0, 0]::FLOAT[] || embedding[3:], label FROM embeddings"""
    )
    vectors.create_view("vectors")
    vectors.write_parquet(f"{tmp_path}/embeddings.parquet")
    expected = database.sql("""SELECT a.vec_id, count(*)
        FROM vectors a JOIN vectors b ON a.label = b.label AND a.vec_id <> b.vec_id
        WHERE list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.93
        GROUP BY a.vec_id""").fetchall()
    linked = queries.embedding_dedup(spark, str(tmp_path)).filter("n_links > 0")
    assert expected
    assert_same_rows(collect_rows(linked.select("vec_id", "n_links")), expected)


def test_flags_benchmark_contamination_with_few_false_positives(
    spark, sample_folder, database
):
    exact_matches = database.sql(
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    ).fetchall()
    report = queries.benchmark_contamination(spark, sample_folder)
    flagged = collect_rows(report.filter("contaminated").select("doc_id"))
    assert exact_matches and set(exact_matches) <= set(flagged)
    # Allow for near-duplicate documents that contain a benchmark item with a few words changed.
    assert len(flagged) <= 1.2 * len(exact_matches)


def test_identifies_languages_of_held_out_documents(spark, sample_folder, database):
    true_labels = dict(database.sql("SELECT doc_id, lang FROM documents").fetchall())
    held_out = queries.language_id(spark, sample_folder).filter("held_out").collect()
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in held_out)
        / len(held_out)
        >= 0.95
    )
