import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from linepulse.llm.tables import persist_as_table
from linepulse.storage.scratch import create_local_df
from tests.compare import to_sorted_tuples
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_prose


def write_corpus(spark, data_dir, rows, labels):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each pipeline stage."""
    rows = [
        (n, generate_prose(n, 100), "en", "web" if n < 80 else "books")
        for n in range(100)
    ]
    # Deliberately corrupted texts for the quality filter to drop.
    rows += [
        (n, generate_prose(n).replace(" ", "### "), "en", "web")
        for n in range(100, 130)
    ]
    rows += [
        (200, generate_prose(5, 100).replace(" ", "  ", 3)),
        (201, generate_prose(6, 98)),
        *edge_case_rows()[3:],
    ]
    labels = [(n, int(n < 100)) for n in range(0, 130, 2)]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(persist_as_table(stage(spark, stage_dfs[-1], data_dir)))
    return stage_dfs


def test_each_stage_processes_previous_stage_output(results):
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = (
        Counter(n for (n,) in to_sorted_tuples(df, "doc_id")) for df in results
    )
    assert raw - filtered == Counter(range(100, 130))
    assert filtered - exact_deduped == Counter([200, 9005])
    assert exact_deduped - near_deduped == Counter([201])
    assert set(mixed) < set(near_deduped) and min(mixed[n] for n in range(80, 100)) > 1
    assert encoded == mixed


def test_all_stages_except_last_preserve_schema(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])


def test_tokens_decode_to_original_text(results):
    texts = dict(to_sorted_tuples(results[0], "doc_id", "text"))
    for doc_id, digest in to_sorted_tuples(results[-1], "doc_id", "decoded_sha256"):
        assert digest == hashlib.sha256(texts[doc_id].encode()).hexdigest()


@pytest.mark.parametrize("rows", [[], edge_case_rows()[:3]])
def test_empty_or_blank_corpus_returns_no_rows(spark, tmp_path, rows):
    assert (
        to_sorted_tuples(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
        )
        == []
    )
