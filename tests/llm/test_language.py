"""Test language identification: held-out accuracy and the effect of text, URL and markup signals."""

import pytest
from pyspark.sql import functions as F

from newsweir.llm.corpus import Corpus, extract_page_attributes
from newsweir.llm.language import (
    declared_language,
    identify_languages,
    filter_known_languages,
)
from newsweir.llm.letter_model import LetterModel
from tests.llm.building import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    documents,
    pages,
    generate_text,
    with_clashing_columns,
)

# This word is equally frequent in all three languages, so on its own it is ambiguous.
SHARED_WORD = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    balanced_texts = {
        lang: generate_text(0, 2000, lang).encode()[:8000].decode(errors="ignore")
        for lang in SYLLABLES
    }
    rows = [
        (0, text + f" {SHARED_WORD}" * 200, lang)
        for lang, text in balanced_texts.items()
    ]
    return LetterModel.fit(documents(spark, rows))


@pytest.fixture(scope="module")
def fused(spark, model):
    hosts = {"de": "news.alpha.de", "fr": "fr.beta.example", "en": "en.beta.example"}
    doc_rows, page_rows = [], []
    for lang, host in hosts.items():
        for n in range(len(doc_rows), len(doc_rows) + 30):
            doc_rows.append((n, generate_text(n, 60, lang)))
            # Simulate a misconfigured template: the English host declares Italian on every page.
            page_rows.append(
                (
                    n,
                    f"https://{host}/{n}",
                    f"<html lang={'it' if lang == 'en' else lang}>",
                )
            )
    cases = {
        100: (SHARED_WORD, "https://FR.beta.example:80/100", ""),
        101: (SHARED_WORD, "https://en.beta.example/101", None),
        102: (SHARED_WORD, "https://shop.alpha.de/102", ""),
        103: (SHARED_WORD, "https://unseen.de/103", ""),
        104: (SHARED_WORD, "https://unseen.test/104", "<HTML class=x LANG='fr-CA'>"),
        105: (
            generate_text(1, 60, "en"),
            "https://news.alpha.de/105",
            '<html lang="de">',
        ),
        106: (SHARED_WORD, "https://other.invalid/106", '<html lang="it">'),
    }
    doc_rows += [(n, text) for n, (text, _, _) in cases.items()] + [
        (107, SHARED_WORD, None, None)
    ]
    page_rows += [(n, url, html) for n, (_, url, html) in cases.items()]
    return collect_by_id(
        identify_languages(documents(spark, doc_rows), pages(spark, page_rows), model)
    )


@pytest.mark.parametrize(
    ("doc_id", "language"),
    [
        (100, "fr"),
        (101, "en"),
        (102, "de"),
        (103, "de"),
        (104, "fr"),
        (105, "en"),
        (106, "en"),
    ],
    ids=[
        "host",
        "sister host",
        "domain",
        "suffix",
        "markup",
        "clear text wins",
        "markup known to lie",
    ],
)
def test_strongest_signal_determines_language(fused, doc_id, language):
    assert (fused[doc_id].language, fused[doc_id].kept) == (language, True)


def test_rejects_ambiguous_text_without_other_signals(fused):
    assert fused[107].confidence < 0.5 and not fused[107].kept


def test_identifies_and_retains_held_out_documents(spark, sample_dir):
    corpus = Corpus(spark, sample_dir)
    held_out_df = corpus.documents().filter("doc_id % 2 = 1")
    fitted_model = LetterModel.fit(corpus.documents().filter("doc_id % 2 = 0"))
    predictions = identify_languages(
        held_out_df.drop("lang"), corpus.pages(), fitted_model
    ).join(held_out_df, "doc_id")
    accuracy, retention_rate = predictions.selectExpr(
        "avg(int(language = lang))", "avg(int(kept))"
    ).first()
    assert accuracy > 0.99 and retention_rate > 0.99


def test_filters_out_texts_without_letters_or_in_unknown_scripts(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 345 ###"),
        (2, "Совершенно другой язык"),
        (3, generate_text(3, 40_000, "de"), None, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    null_pages = with_clashing_columns(pages(spark, [(None, None, None)] * 2))
    predictions = identify_languages(docs, null_pages, model).collect()
    assert len(predictions) == len(rows)
    assert {
        row.language for row in predictions if row.doc_id in (900, 901, 902, 1, 2)
    } == {"und"}
    filtered_df = filter_known_languages(docs, null_pages, model)
    assert filtered_df.dtypes == docs.dtypes
    assert 3 in collect_by_id(filtered_df) and filtered_df.count() == sum(
        row.kept for row in predictions
    )


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some text", None)])
    (row,) = identify_languages(docs, pages(spark, []), LetterModel.fit(docs)).collect()
    assert (row.language, row.kept) == ("und", False)


def test_extracts_doc_id_from_last_url_path_segment(spark):
    meta = '<html><meta content="es" http-equiv="Content-Language">'
    rows = [
        (2, "http://a.example/en/7.html?page=2", '<html lang="en">'),
        (1, "http://a.example/7/#top", meta),
    ]
    rows += [
        (3, "http://8", ""),
        (4, "http://a.example/?next=/9", ""),
        (5, f"http://a.example/{'9' * 30}", ""),
    ]
    attributes = extract_page_attributes(
        pages(spark, rows), declared=declared_language(F.col("html"))
    )
    assert attributes.collect() == [(7, "es")]
