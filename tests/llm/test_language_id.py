"""Test the text model's held-out accuracy and the effect of each language hint. All hostnames are fictitious."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import to_multiset, create_test_df
from tillroll.llm import queries
from tillroll.llm.language_id import (
    TextModel,
    document_language_hints,
    drop_unidentified,
    identify_languages,
    page_language_hints,
    train_text_model,
)
from tillroll.llm.texts import SLICE_BYTES, slices

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="module")
def model(sample_documents):
    return train_text_model(sample_documents.filter("doc_id % 2 = 0"), max_examples=50)


def test_accuracy_on_held_out_documents(sample_documents, model):
    held_out_df = sample_documents.filter("doc_id % 2 = 1").select(
        "lang", "text", *document_language_hints()
    )
    predictions = identify_languages(held_out_df, model, ["lang"]).collect()
    assert model.languages == ("de", "en", "es", "fr", "und")
    assert (
        np.mean([row.accepted and row.language == row.lang for row in predictions])
        > 0.98
    )


def test_hints_resolve_ambiguous_text_without_overriding_clear_text(spark):
    training_rows = [
        (1, "ein haus und taxi", "de", None),
        (2, "une cour les taxi", "fr", None),
        (3, "unused", None, None),
    ]
    bilingual_model = train_text_model(
        create_test_df(spark, DOCUMENT_SCHEMA, training_rows)
    )
    german = "ein haus und " * 3
    french = "une cour les " * 3
    host_prior_rows = [
        ("crowd", german, None, "www.berg.com"),
        ("crowd", french, None, "www.mont.com"),
    ] * 60
    cases = [
        ("declared de", "taxi", "DE-at", None),
        ("declared fr", "taxi", "fr", ""),
        ("suffix de", "taxi", "xx", "new.at:8080"),
        ("suffix fr", "taxi", None, "NEW.FR"),
        ("host de", "taxi", None, "www.berg.com"),
        ("host fr", "taxi", None, "www.mont.com"),
        ("domain de", "taxi", None, "shop.berg.com"),
        ("domain fr", "taxi", None, "shop.mont.com"),
        ("text de", german, "fr", "www.mont.com"),
        ("text fr", french, "de", "www.berg.com"),
    ]
    schema = "name string, text string, declared string, host string"
    df = create_test_df(spark, schema, [*host_prior_rows, *cases, ("no clue", "taxi")])
    predictions = {
        row.name: row
        for row in identify_languages(df, bilingual_model, ["name"]).collect()
    }
    assert all(
        predictions[name].accepted and predictions[name].language == name[-2:]
        for name, *_ in cases
    )
    assert predictions["host fr"].confidence > predictions["domain fr"].confidence
    assert not predictions["no clue"].accepted and predictions[
        "no clue"
    ].confidence == pytest.approx(0.5, abs=0.02)


def test_returns_first_language_on_tie(spark, model):
    tied_model = TextModel(("aa", "bb", "und"), model.log_probabilities[[1, 1, -1]])
    df = create_test_df(
        spark,
        "doc_id bigint, text string, declared string, host string",
        [(1, "the and of the with")],
    )
    assert identify_languages(df, tied_model, ["doc_id"]).first() == (
        1,
        "aa",
        0.5,
        False,
    )


def test_extracts_declared_language_and_host_from_pages(spark):
    cases = {
        '<!DOCTYPE html><HTML class="a" LANG = "de-AT">': "de",
        "<html xml:lang=fr>": "fr",
        '<html><meta content="es" http-equiv="Content-Language">': "es",
        '<html><p lang="en">': "",
        None: None,
    }
    df = create_test_df(
        spark, "html string, url string", [(page, "http://A.de/x") for page in cases]
    )
    assert to_multiset(df.select("html", *page_language_hints())) == to_multiset(
        (*case, "a.de") for case in cases.items()
    )


def test_handles_edge_case_rows(spark, model):
    english = "the and of that with the " * 2
    german = "der und nicht für die ein"
    accepted_rows = [(1, english), (1, english), (None, english), (2, english * 10_000)]
    rejected_rows = [
        (1, None),
        (None, ""),
        (3, "12 + 34"),
        (4, "Совсем другой язык без примеров"),
        (5, german),
    ]
    docs = create_test_df(spark, DOCUMENT_SCHEMA, accepted_rows + rejected_rows)
    filtered_df = drop_unidentified(docs, model, wanted=["en", "fr"])
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        accepted_rows
    )


def test_arrow_batch_size_is_bounded(spark, model, monkeypatch):
    row_count, oversized_batches = (spark.sparkContext.accumulator(0) for _ in range(2))

    def spy_on_slices(batches):
        for batch in batches:
            row_count.add(len(batch))
            oversized_batches.add(batch.nbytes > 2 * SLICE_BYTES)
            yield from slices([batch])

    monkeypatch.setattr("tillroll.llm.texts.slices", spy_on_slices)
    text = F.concat(F.lit("the and of that with " * 1000), F.col("id")).alias("text")
    df = spark.range(400, numPartitions=1).select(
        "id", text, F.lit("").alias("declared"), F.lit("").alias("host")
    )
    assert to_multiset(identify_languages(df, model, ["id"]).select("language")) == {
        ("en",): 400
    }
    assert (row_count.value, oversized_batches.value) == (400, 0)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = create_test_df(
        spark, DOCUMENT_SCHEMA, [(1, "some words"), (2, "42"), (3, None)]
    )
    assert to_multiset(
        drop_unidentified(docs, train_text_model(docs)).select("doc_id")
    ) == to_multiset([(1,)])


def test_query_classifies_all_documents_and_pages(spark, sample_dir, sample_texts):
    predictions = queries.languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions if row.page_id is None) == sorted(
        sample_texts
    )
    url_languages = dict(
        queries.read(spark, sample_dir, "pages")
        .select("page_id", F.split("url", "/")[3])
        .collect()
    )
    is_correct = [
        row.language == url_languages[row.page_id]
        for row in predictions
        if row.doc_id is None
    ]
    assert len(is_correct) == len(url_languages) and np.mean(is_correct) > 0.98
