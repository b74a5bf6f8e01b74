import inspect
from collections import defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spendline.llm import latent, queries, tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    make_text_rows,
    generate_words,
)
from tests.support import assert_same_rows, frame, collect_rows

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and "folder" in inspect.signature(function).parameters
]


def write_tables(spark, folder, rows, trusted_ids=(), items=()):
    dataframes = {
        "documents": documents(spark, rows),
        "labels": frame(
            spark,
            "doc_id long, quality int, toxic int",
            [(n, 1, 0) for n in trusted_ids],
        ),
        "benchmark": frame(spark, "item_id long, text string", enumerate(items)),
        "embeddings": frame(
            spark, "vec_id long, embedding array<float>, label int", []
        ),
    }
    for name, df in dataframes.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("no_documents"), [])


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_give_empty_results(spark, no_documents, query):
    assert query(spark, no_documents).collect() == []


@pytest.mark.parametrize("broadcast_rows", [1000, -1], ids=["broadcast", "shuffled"])
def test_every_stage_takes_effect(spark, tmp_path, monkeypatch, broadcast_rows):
    monkeypatch.setattr(tables, "_BROADCAST_ROWS", broadcast_rows)
    benchmark_item = " ".join(generate_words(900, 30))
    texts = {n: " ".join(generate_words(n, 200)) for n in range(80)} | {
        None: " ".join(generate_words(99, 200))
    }
    dirty_texts = {
        100: "$$$ ".join(generate_words(100, 200)),
        101: None,
        102: texts[1],
        103: " ".join(edited(generate_words(2, 200), 2, 0)),
        104: f"{' '.join(generate_words(104, 200))} {benchmark_item}",
        # Dummy password, not a real credential.
        105: f"{' '.join(generate_words(105, 200))} password=hunter2hunter2",
    }
    rows = [(doc_id, text, "aa") for doc_id, text in (texts | dirty_texts).items()]
    folder = write_tables(spark, tmp_path, rows + rows[:1], range(50), [benchmark_item])
    docs = input_docs = tables.read_corpus_table(spark, folder, "documents")
    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = tables.stored(stage(spark, docs, folder))
        retained_ids_by_stage.append(
            sorted(row.doc_id for row in docs.filter("doc_id >= 100").collect())
        )
    assert retained_ids_by_stage == [
        [102, 103, 104, 105],
        [104, 105],
        [105],
        [105],
        [105],
    ]
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    decoded = [
        (doc_id, tokenizer.decode(memoryview(ids).cast("I").tolist()[:-1]))
        for doc_id, ids in collect_rows(docs.select("doc_id", "ids"))
    ]
    texts[105] = dirty_texts[105].replace("hunter2hunter2", "[SECRET]")
    assert_same_rows(decoded, texts.items())


def test_pipeline_preserves_edge_case_and_long_texts(spark, tmp_path):
    long_doc_words = generate_words(7, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_doc_words),
        " ".join(edited(long_doc_words, 200, 1)),
        EDGE_CASE_TEXTS[-1],
    ]
    folder = write_tables(
        spark,
        tmp_path,
        make_text_rows(texts),
        items=[" ".join(generate_words(900, 30))],
    )
    tokens_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, folder).orderBy("piece").collect():
        tokens_by_doc[piece.doc_id] += memoryview(piece.ids).cast("I").tolist()
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    # Without trusted text, only blank documents are filtered out; deduplication then drops two more.
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == dict(make_text_rows(texts)[3:-2])


def test_decontamination_fits_on_all_input_documents(spark, tmp_path, fitted_texts):
    benchmark_item = " ".join(generate_words(900, 30))
    rows = make_text_rows(
        [benchmark_item, *(" ".join(generate_words(n, 100) * 60) for n in range(100))]
    )
    folder = write_tables(spark, tmp_path, rows, items=[benchmark_item])
    docs = tables.read_corpus_table(spark, folder, "documents")
    clean_docs = corpus_pipeline.decontaminate(spark, docs, folder)
    assert fitted_texts == [len(rows) + 1]
    assert_same_rows(
        collect_rows(clean_docs.select("doc_id")), [(doc_id,) for doc_id, _ in rows[1:]]
    )


def test_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    texts = spark.range(0, 200, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_sizes = [
        n
        for (n,) in collect_rows(
            tables.stored(texts.mapInArrow(get_batch_sizes, "n_bytes long"))
        )
    ]
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) < 5_000_000
