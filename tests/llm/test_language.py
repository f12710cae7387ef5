"""Test language identification on synthetic languages with different alphabets."""

import pytest

from tests.llm.support import documents, random_text
from tillwatch.llm.language import MAX_LANGUAGES, LanguageModel

LETTERS = {"north": "aeiklmnst", "south": "aeobdgrst", "west": "aéüclmprz"}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def generate_text(language, num_words, seed=0):
    return random_text(seed, num_words, LETTERS[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(lang, 300, n), lang) for n in range(1, 40) for lang in LETTERS
    ]
    invalid_rows = [
        (None, None, "north"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
    ]
    return LanguageModel.fit(documents(spark, rows + invalid_rows, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def identify(spark, model):
    return lambda *texts: model.identify(
        documents(spark, [(None, t) for t in texts])
    ).collect()


def test_fit_ignores_rows_without_labels_or_letters(model):
    assert model.languages == ("north", "south", "west")


def test_identifies_unseen_monolingual_texts(identify):
    cases = [
        (lang, num_words) for lang in LETTERS for num_words in (8, 50, 500, 40_000)
    ]
    actual = identify(
        *(generate_text(lang, num_words, seed=99).upper() for lang, num_words in cases)
    )
    assert [row.proportions for row in actual] == [[(1.0, lang)] for lang, _ in cases]
    assert [row.lang_pred for row in actual] == [lang for lang, _ in cases]
    assert min(row.score for row in actual) > 0.95


def test_estimates_language_proportions_in_multilingual_text(identify):
    (row,) = identify(
        f"{generate_text('west', 100)} {generate_text('north', 300)} {generate_text('south', 600)}"
    )
    assert [entry.lang for entry in row.proportions] == ["south", "north", "west"]
    assert [entry.share for entry in row.proportions] == pytest.approx(
        [0.6, 0.3, 0.1], abs=0.03
    )
    assert (row.lang_pred, row.score) == ("south", pytest.approx(0.6, abs=0.03))


def test_single_foreign_word_does_not_trigger_language_switch(identify):
    (row,) = identify(
        f"{generate_text('north', 100)} {generate_text('west', 1)} {generate_text('north', 100)}"
    )
    assert row.proportions == [(1.0, "north")]


def test_scores_are_independent_of_partitioning(spark, model):
    texts = [
        f"{generate_text('west', n, n)} {generate_text('south', 30, n)}"
        for n in range(0, 60, 3)
    ]
    docs = documents(spark, enumerate(texts))
    coalesced_scores, repartitioned_scores = (
        dict(model.identify(df).select("doc_id", "score").collect())
        for df in (docs.coalesce(1), docs.repartition(7))
    )
    assert coalesced_scores == pytest.approx(repartitioned_scores, abs=1e-6)


def test_texts_without_letters_are_undetermined(identify):
    actual = identify(None, "", " 12 ?! 😀")
    assert {(row.lang_pred, row.score, len(row.proportions)) for row in actual} == {
        ("und", 0, 0)
    }


def test_unknown_script_predicts_known_language_with_zero_score(model, identify):
    (row,) = identify(random_text(1, 100, "абвгдежз"))
    assert row.lang_pred in model.languages and row.score == 0


def test_filter_keeps_clean_texts_and_preserves_columns(spark, model):
    texts = [
        generate_text("north", 30),
        generate_text("west", 30),
        None,
        "404",
        random_text(1, 30, "абвгдежз"),
    ]
    docs = documents(spark, [*enumerate(texts), (0, texts[0])])
    assert model.keep(docs).collect() == docs.filter("doc_id < 2").collect()
    assert [row.doc_id for row in model.keep(docs, ["west"]).collect()] == [1]


def test_empty_model_only_drops_texts_without_letters(spark):
    empty_model = LanguageModel.fit(documents(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, [(1, "words"), (2, "...")])
    assert [row.lang_pred for row in empty_model.identify(docs).collect()] == [
        "und",
        "und",
    ]
    assert [row.doc_id for row in empty_model.keep(docs).collect()] == [1]


def test_fit_rejects_too_many_languages(spark):
    docs = spark.range(MAX_LANGUAGES + 1).selectExpr(
        "'a' AS text", "string(id) AS lang"
    )
    with pytest.raises(ValueError, match="different values"):
        LanguageModel.fit(docs)
