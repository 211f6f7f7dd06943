import pytest
from pyspark.errors import AnalysisException

from linepulse.llm.language import LanguageModel, identify_languages
from linepulse.llm.quality import QualityModel, score_quality
from linepulse.llm.saved_models import (
    load_language_model,
    load_quality_model,
    save_language_model,
    save_quality_model,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    edge_case_rows,
    generate_prose,
)


def test_quality_model_round_trip_preserves_scores(spark, tmp_path):
    examples = [(generate_prose(n), 1) for n in range(10)] + [
        (generate_prose(n).upper(), 0) for n in range(10)
    ]
    model = QualityModel.fit(examples, steps=200)
    path = str(tmp_path / "quality [1]")
    save_quality_model(spark, model, path)
    docs_df = make_documents_df(
        spark, [(1, generate_prose(20).upper()), *edge_case_rows()]
    )
    scores = to_sorted_tuples(score_quality(docs_df, load_quality_model(spark, path)))
    assert scores == to_sorted_tuples(score_quality(docs_df, model))
    assert len({score for _, score, _ in scores}) > 2


@pytest.mark.parametrize("languages", [list(SYLLABLES), []])
def test_language_model_round_trip_preserves_predictions(spark, tmp_path, languages):
    examples = [(generate_prose(1, 200, language), language) for language in languages]
    model = LanguageModel.fit(examples, steps=20, seed=7)
    path = str(tmp_path / "language")
    save_language_model(spark, model, path)
    docs_df = make_documents_df(
        spark,
        [(1, generate_prose(2, 30, "ru")), (2, generate_prose(3, 30, "de")), (3, None)],
    )
    loaded_model = load_language_model(spark, path)
    assert to_sorted_tuples(
        identify_languages(docs_df, loaded_model)
    ) == to_sorted_tuples(identify_languages(docs_df, model))


def test_saved_model_cannot_be_overwritten_or_loaded_as_wrong_type(spark, tmp_path):
    path = str(tmp_path / "model")
    save_language_model(spark, LanguageModel.fit([]), path)
    with pytest.raises(AnalysisException, match="already exists"):
        save_quality_model(spark, QualityModel.fit([]), path)
    with pytest.raises(ValueError, match="no quality model"):
        load_quality_model(spark, path)
