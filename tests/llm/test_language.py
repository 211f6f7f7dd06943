import numpy as np
import pytest

from linepulse.llm import queries
from linepulse.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from linepulse.llm.learning import softmax
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    edge_case_rows,
    generate_prose,
)


def make_multilingual_rows(ids, num_words):
    languages = [list(SYLLABLES)[n % 3] for n in ids]
    return [
        (n, generate_prose(n, num_words, lang), lang) for n, lang in zip(ids, languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(
            spark, make_multilingual_rows(range(60), 80) + edge_case_rows()
        )
    )


def test_identifies_language_of_short_unseen_texts(spark, model):
    rows = make_multilingual_rows(range(100, 400), 8)
    mislabelled_df = make_documents_df(spark, [(n, text, "xx") for n, text, _ in rows])
    predictions_df = identify_languages(mislabelled_df, model)
    assert to_sorted_tuples(predictions_df, "doc_id", "lang_pred") == [
        (n, lang) for n, _, lang in rows
    ]


def test_long_text_prediction_aggregates_all_windows(model):
    [(language, score)] = model.predict(
        [f"{generate_prose(1, 2_000, 'en')} {generate_prose(2, 4_000, 'de')}"]
    )
    assert language == "de" and 0.6 < score < 0.8


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = to_sorted_tuples(
        identify_languages(
            make_documents_df(spark, [(1, "12 + ٣ € 🙂"), *edge_case_rows()]), model
        )
    )
    assert [language for _, language, _ in predictions] == [
        "en",
        *["und"] * 4,
        "en",
        "en",
        "en",
    ]
    assert all(
        score == 0 if language == "und" else 0.9 < score <= 1
        for _, language, score in predictions
    )


def test_handles_fewer_than_two_training_languages(spark):
    empty_model = train_language_model(make_documents_df(spark, []))
    assert empty_model.predict(["word"]) == [("und", 0.0)]
    assert (
        to_sorted_tuples(identify_languages(make_documents_df(spark, []), empty_model))
        == []
    )
    assert LanguageModel.fit([("sana", "fi")]).predict(["word"]) == [("fi", 1.0)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = LanguageModel(["a", "b", "c"], rng)
    for name in ("embeddings", "filters", "thresholds", "weights", "bias"):
        setattr(model, name, getattr(model, name).astype(np.float64))
    windows = rng.integers(256, size=(6, 131), dtype=np.uint8)
    labels = np.arange(6) % 3

    def compute_loss():
        return -np.log(softmax(model.logits(windows))[np.arange(6), labels]).mean()

    for parameter, gradient in zip(model.parameters, model.gradients(windows, labels)):
        perturbation = rng.normal(0, 1e-7, parameter.shape) * (
            model.in_width if parameter is model.filters else 1
        )
        loss_before = compute_loss()
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predictions_df = queries.document_languages(spark, data_dir).filter("held_out")
    results = to_sorted_tuples(
        predictions_df.join(queries.read_documents(spark, data_dir), "doc_id"),
        "lang_pred",
        "lang",
    )
    assert len(results) > 200
    assert np.mean([predicted == lang for predicted, lang in results]) > 0.98
