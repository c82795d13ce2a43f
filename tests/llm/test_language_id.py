import pytest
from pyspark.sql.functions import lit

from stridebook.llm.jobs import page_languages, read_table
from stridebook.llm.language_id import identify_languages
from stridebook.llm.language_model import train_language_model

# These sentences and the URLs below are synthetic test data.
ENGLISH = "the quick weather of the north was what they thought it would be " * 3
GERMAN = "das schöne wetter im norden ist nicht so schlecht wie sie dachten " * 3
FRENCH = "le beau temps du nord est exactement celui que nous avions espéré " * 3


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", ENGLISH),
        ("de", GERMAN),
        ("fr", FRENCH),
        (None, ENGLISH),
        ("xx", None),
    ] * 20
    return train_language_model(spark.createDataFrame(rows, "lang string, text string"))


def page(text="", declared=None):
    return f"<html{f' lang={declared!r}' if declared else ''}><body><p>{text}</p></body></html>"


def predict_languages(spark, model, target_pages, context_pages=()):
    rows = [
        (page_id, *row) for page_id, row in enumerate([*target_pages, *context_pages])
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    conflicting_columns_df = pages.withColumns(
        {"host": lit(1), "text": lit("mine"), "language": lit(2)}
    )
    return (
        identify_languages(conflicting_columns_df, model)
        .orderBy("page_id")
        .collect()[: len(target_pages)]
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    context_pages = [
        *[("https://a.shop.example/x", page(FRENCH))] * 20,
        *[("https://b.shop.example/x", page(GERMAN))] * 60,
        *[("https://big.example/x", page(ENGLISH))] * 300,
        *[(f"https://site{n}.test/", page(FRENCH)) for n in range(30)],
    ]
    expected_by_page = {
        ("http://a.shop.example/1", page(ENGLISH, "de")): "en",
        ("http://unseen.invalid/", page(declared="fr-CA")): "fr",
        ("HTTP://me@A.Shop.Example.:8080/?q", page("42")): "fr",
        ("http://c.shop.example/", None): "de",
        ("http://new.test/", ""): "fr",
        ("http://made-up-name.co.at/", ""): "de",
        ("http://other.invalid2/", ""): "en",
        (None, f"<script>{ENGLISH * 9}</script><!-- {ENGLISH * 9} -->{GERMAN}"): "de",
        (None, page(ENGLISH + FRENCH * 20_000)): "fr",
        ("", None): "und",
    }
    predictions = predict_languages(spark, model, list(expected_by_page), context_pages)
    assert [row.language for row in predictions] == list(expected_by_page.values())
    assert all(
        sum(row.probabilities.values()) == pytest.approx(1) for row in predictions
    )


def test_template_default_lang_attribute_is_downweighted(spark, model):
    context_pages = [
        (None, page(text, "en")) for text in (ENGLISH, GERMAN, FRENCH)
    ] * 100
    context_pages += [
        (None, page(GERMAN, "de")),
        (None, page(ENGLISH)),
        (None, page(FRENCH)),
    ] * 30
    target_pages = [(None, page(declared="en")), (None, page(declared="de"))]
    default_lang_row, explicit_lang_row = predict_languages(
        spark, model, target_pages, context_pages
    )
    assert (
        default_lang_row.probabilities["en"] < 0.45
        and explicit_lang_row.probabilities["de"] > 0.9
    )


def test_page_is_excluded_from_its_own_prior(spark, model):
    with_host, without_host = predict_languages(
        spark, model, [("http://one.test", page("le")), (None, page("le"))]
    )
    assert with_host.probabilities == pytest.approx(without_host.probabilities)


def test_empty_tables(spark, model):
    assert predict_languages(spark, model, []) == []
    empty_model = train_language_model(
        spark.createDataFrame([], "lang string, text string")
    )
    assert (
        predict_languages(spark, empty_model, [("http://one.test", page(ENGLISH))])[
            0
        ].language
        == "und"
    )


def test_text_only_held_out_accuracy(spark, season):
    docs = read_table(spark, season, "documents")
    held_out_filter = "pmod(hash(text), 3) = 0"
    trained_model = train_language_model(
        docs.filter(f"NOT {held_out_filter}"), docs_per_language=100
    )
    pages = docs.filter(held_out_filter).selectExpr(
        "lang AS page_id", "'' AS url", "text AS html"
    )
    predictions_df = identify_languages(pages, trained_model)
    assert predictions_df.selectExpr("avg(int(language = page_id))").first()[0] > 0.95


def test_sample_page_predictions_mostly_match_declared_language(spark, season):
    predictions = page_languages(spark, season).collect()
    assert len(predictions) == read_table(spark, season, "pages").count()
    assert sum(
        row.language == row.declared_language for row in predictions
    ) > 0.95 * len(predictions)
