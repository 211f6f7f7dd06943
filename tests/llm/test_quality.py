import random

import numpy as np
import pytest

from linepulse.llm import queries
from linepulse.llm.documents import collect_examples
from linepulse.llm.learning import softmax
from linepulse.llm.quality import (
    drop_low_quality,
    extract_hashed_features,
    score_quality,
    train_quality_model,
)
from linepulse.storage.scratch import create_local_df
from tests.compare import to_sorted_tuples
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_prose


def junk(seed):
    """Generate low-quality text by uppercasing words, repeating them or appending symbols."""
    words = generate_prose(seed).split()
    noise_template = random.Random(seed).choice(
        ["{0}###", "{1}!!", "{0} {0} {0} {0} {0} {0}"]
    )
    return " ".join(noise_template.format(word, word.upper()) for word in words)


def make_labelled_rows(doc_ids):
    return [(n, junk(n) if n % 4 == 0 else generate_prose(n)) for n in doc_ids]


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (9001, 1),
        (9004, None),
        (None, 0),
        (0, 0),
    ]
    docs_df = make_documents_df(
        spark, make_labelled_rows(range(200)) + edge_case_rows()
    )
    return train_quality_model(docs_df, make_labels_df(spark, labels))


def test_classifies_unseen_documents(spark, model):
    scores_df = score_quality(
        make_documents_df(spark, make_labelled_rows(range(200, 400))), model
    )
    assert to_sorted_tuples(scores_df, "doc_id", "predicted") == [
        (n, int(n % 4 > 0)) for n in range(200, 400)
    ]


def test_score_is_softmax_of_projected_mean_embedding(spark, model):
    text = f"{generate_prose(1, 30)} {junk(4)[:150]}"
    mean_embedding = np.mean(
        [
            model.embeddings[indices].mean(axis=0)
            for indices in extract_hashed_features(text)
        ],
        axis=0,
    )
    [(score,)] = to_sorted_tuples(
        score_quality(make_documents_df(spark, [(1, text)]), model), "score"
    )
    assert score == pytest.approx(
        softmax(mean_embedding @ model.weights + model.bias)[1], abs=1e-4
    )


def test_long_documents_are_scored_without_truncation(spark, model):
    prefix = generate_prose(1, 3_000)
    docs_df = make_documents_df(
        spark, [(1, prefix), (2, " ".join([prefix, *map(junk, range(400))]))]
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert (filtered_df.columns, to_sorted_tuples(filtered_df, "doc_id")) == (
        docs_df.columns,
        [(1,)],
    )


def test_scores_every_edge_case_row(spark, model):
    scores = to_sorted_tuples(
        score_quality(make_documents_df(spark, edge_case_rows()), model),
        "doc_id",
        "score",
    )
    assert [doc_id for doc_id, _ in scores] == [
        None,
        9001,
        9002,
        9003,
        9004,
        9005,
        9005,
    ]
    assert [score for _, score in scores[1:4]] == pytest.approx(
        [softmax(model.bias)[1]] * 3
    )
    assert scores[-1] == scores[-2]


def test_untrained_model_scores_one_half_and_threshold_is_inclusive(spark):
    untrained_model = train_quality_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert to_sorted_tuples(
        score_quality(
            make_documents_df(spark, [(1, "a")]), untrained_model, threshold=0.5
        )
    ) == [(1, 0.5, 1)]
    assert (
        to_sorted_tuples(score_quality(make_documents_df(spark, []), untrained_model))
        == []
    )


def test_collect_examples_respects_max_bytes_without_truncating(spark):
    docs_df = make_documents_df(
        spark, [(1, "aaaa"), (2, "b" * 11), (3, "ccccc"), (4, "dd")]
    )
    candidates_df = create_local_df(
        spark, [(n, 1, n) for n in range(5)], "doc_id long, label int, turn int"
    )
    assert collect_examples(docs_df, candidates_df, max_bytes=10) == [
        ("aaaa", 1),
        ("ccccc", 1),
    ]


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    scores_df = queries.quality_scores(spark, data_dir)
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions = to_sorted_tuples(
        scores_df.filter("held_out").join(labels_df, "doc_id"), "predicted", "quality"
    )
    assert np.mean([predicted == quality for predicted, quality in predictions]) > 0.95

    flip_held_out_expr = (
        "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flip_held_out_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert to_sorted_tuples(
        queries.quality_scores(spark, str(tmp_path))
    ) == to_sorted_tuples(scores_df)
