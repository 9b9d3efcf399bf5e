"""Tests for language identification: held-out accuracy and the effect of each signal. The pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from filinglens.llm.language import identify_languages, train_text_model
from filinglens.llm.queries import page_languages, read_table
from tests.build import frame
from tests.compare import collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELLED_DOCS_SCHEMA = "doc_id bigint, lang string, text string"
GERMAN_TEXT = "der Hund und die Katze schlafen nicht in der Küche, sondern auf dem Dach"
ENGLISH_TEXT = "the dog and the cat are not sleeping in the kitchen but on the roof"
FRENCH_TEXT = "le chien et le chat ne dorment pas dans la cuisine mais sur le toit"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (1, "de", GERMAN_TEXT),
        (2, "en", ENGLISH_TEXT),
        (None, "fr", FRENCH_TEXT),
        (4, None, ENGLISH_TEXT),
        (5, "xx", None),
    ]
    return train_text_model(frame(spark, LABELLED_DOCS_SCHEMA, training_rows))


def test_classifies_held_out_documents_from_text_alone(spark, sample):
    docs_df = read_table(spark, sample, "documents")
    model = train_text_model(docs_df.filter("doc_id % 2 = 0"), sample_per_language=40)
    held_out_df = docs_df.filter("doc_id % 2 = 1").selectExpr(
        "lang AS page_id", "string(NULL) AS url", "text AS html"
    )
    assert (
        identify_languages(held_out_df, model)
        .agg(F.expr("avg(int(lang = page_id))"))
        .first()[0]
        > 0.97
    )


def test_sample_predictions_match_language_in_url_path(spark, sample):
    ground_truth_df = read_table(spark, sample, "pages").selectExpr(
        "page_id", "split(url, '/')[3] AS truth"
    )
    result_df = page_languages(spark, sample).join(ground_truth_df, "page_id")
    assert result_df.count() == ground_truth_df.count()
    assert result_df.agg(F.expr("avg(int(lang = truth))")).first()[0] > 0.98


def test_prefers_text_and_falls_back_to_metadata_signals(spark, model):
    cases = [
        (
            "https://a.example.fr/",
            f'<html lang="fr"><p>{GERMAN_TEXT}</p><script>{FRENCH_TEXT * 9}</script>',
            "de",
        ),
        ("https://b.example.com/", "<HTML LANG=fr-CA><p>42</p>", "fr"),
        (
            "https://c.example.com/",
            '<meta content="fr" http-equiv="Content-Language">',
            "fr",
        ),
        ("http://user@NEU.Beispiel.AT.:8080/x.fr", None, "de"),
        ("https://new.sample.co.uk/", "", "en"),
        ("https://blog.chats.org/empty", "<!-- the comment is not the text", "fr"),
        ("https://new.chats.org/", "", "fr"),
        ("https://english.chats.org/", "", "en"),
    ]
    background_pages = [("https://blog.chats.org/", FRENCH_TEXT)] * 40 + [
        ("https://english.chats.org/", ENGLISH_TEXT)
    ] * 12
    background_pages += [("https://other.org/", ENGLISH_TEXT)] * 60
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)] + [
        (None, *page) for page in background_pages
    ]
    result_df = identify_languages(frame(spark, PAGES_SCHEMA, rows), model).filter(
        "page_id IS NOT NULL"
    )
    actual = collect_sorted(result_df, "page_id", "lang", "text_lang", "host")
    assert [row[1] for row in actual] == [expected for *_, expected in cases]
    assert [row[2] for row in actual] == ["de"] + [None] * 7
    assert actual[3][3] == "neu.beispiel.at"


def test_downweights_declared_language_that_corpus_shows_is_a_default(spark, model):
    def get_confidence(background_text: str) -> float:
        rows = [(0, None, '<html lang="en">')] + [
            (1, None, f'<html lang="en">{background_text}')
        ] * 30
        rows += [
            (1, None, ENGLISH_TEXT if background_text == GERMAN_TEXT else GERMAN_TEXT)
        ] * 30
        return (
            identify_languages(frame(spark, PAGES_SCHEMA, rows), model)
            .filter("page_id = 0")
            .first()
            .confidence
        )

    assert get_confidence(ENGLISH_TEXT) > 0.9 > 0.6 > get_confidence(GERMAN_TEXT)


def test_handles_nulls_long_pages_duplicates_column_name_collisions_and_empty_input(
    spark, model
):
    schema = f"{PAGES_SCHEMA}, host int, scores int"
    rows = [
        (None, None, None),
        (1, "::", "<" * 200_000),
        (1, "::", "<" * 200_000),
        (2, "x", ENGLISH_TEXT * 20_000),
    ]
    actual = collect_sorted(
        identify_languages(frame(spark, schema, rows), model),
        "page_id",
        "host",
        "text_lang",
        "lang",
    )
    assert actual == [
        (None, None, None, "en"),
        (1, None, None, "en"),
        (1, None, None, "en"),
        (2, "x", "en", "en"),
    ]
    assert identify_languages(frame(spark, schema, []), model).isEmpty()
    untrained_model = train_text_model(frame(spark, LABELLED_DOCS_SCHEMA, []))
    assert collect_sorted(
        identify_languages(frame(spark, schema, rows[-1:]), untrained_model)
    ) == [(2, "x", None, None, None, None)]
