"""PII detection and redaction: high-recall regexes generate candidate spans, and boosted trees classify them.

The trees are compiled to SQL, so inference is a single scan using built-in functions, with no shuffle and no
Python on the executors. Only training uses numpy, on a bounded number of labelled spans.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import boosting
from tillroll.llm.pii_candidates import KINDS, find_base_spans, candidates, has_digit
from tillroll.llm.pii_examples import generate_synthetic_examples
from tillroll.llm.spans import (
    prefix_max_end,
    sort_spans,
    let,
    mask_spans,
    sort_array_by,
)
from tillroll.llm.texts import sanitise_text

MAX_EXAMPLES = 8000
MIN_PRECISION = 0.98


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, a linear calibration from margin to log odds, and a probability threshold per PII kind."""

    forest: Sequence[boosting.Split | float]
    n_features: int
    slope: float
    offset: float
    thresholds: Mapping[str, float]


def train_span_model(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_precision: float = MIN_PRECISION,
) -> SpanModel:
    """Fit a model on `text` and its ground-truth `spans`, using at most `max_examples` candidates sampled by hash.

    A third of the texts is held out to calibrate the probabilities and select, for each kind, the lowest threshold
    of at least 0.5 that achieves `min_precision`. If no threshold does, candidates of that kind are never accepted.
    """
    texts_df = labelled_df.select(sanitise_text(), "spans")
    candidates_df = texts_df.select(
        F.xxhash64("text").alias("lot"),
        "spans",
        F.inline_outer(candidates(F.col("text"), F.lit(True))),
    ).dropna(subset="kind")
    is_pii = F.expr(
        "exists(spans, span -> (span.kind, span.start, span.end) = (kind, start, end))"
    )
    examples_df = candidates_df.select(
        "lot", "kind", "features", F.coalesce(is_pii, F.lit(False)).alias("label")
    )
    rows = examples_df.orderBy(*examples_df.columns).limit(max_examples).collect()
    if len({row.label for row in rows}) < 2:
        raise ValueError(
            "training needs candidates that are personal data and candidates that are not"
        )
    text_hashes, kinds, features, labels = map(np.array, zip(*rows))

    is_holdout = text_hashes % 3 == 0
    forest = boosting.fit_trees(features[~is_holdout], labels[~is_holdout])
    margins, kinds, labels = (
        boosting.predict_margins(forest, features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    slope, offset = boosting.calibrate(margins, labels)
    probabilities = boosting.sigmoid(slope * margins + offset)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in KINDS
    }
    return SpanModel(forest, features.shape[1], slope, offset, thresholds)


def default_model(spark: SparkSession) -> SpanModel:
    """Train a model on synthetic sentences, for use when a corpus has no labelled spans."""
    return train_span_model(generate_synthetic_examples(spark, MAX_EXAMPLES * 3 // 4))


def detect_pii(documents_df: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, with fields `kind`, `start`, `end`, `base` and `probability`.

    Base spans have an unambiguous format and are always kept. The model adds candidates not contained in another
    span, preferring the higher probability when bounds are identical. Spans are sorted by start, then in `KINDS`
    order. Null and empty texts have no spans, and texts are not truncated. Rows are processed independently, so null
    IDs and duplicates are preserved. Other columns are ignored.
    """
    return _with_spans(
        documents_df.select(F.struct("doc_id").alias("row"), sanitise_text()), model
    ).select("row.*", "spans")


def redact(documents_df: DataFrame, model: SpanModel) -> DataFrame:
    """Replace PII in `text` with masks such as `[EMAIL]`. Null or PII-free texts and other columns are unchanged."""
    spans_df = _with_spans(
        documents_df.select(F.struct("*").alias("row"), sanitise_text()), model
    )
    redacted = F.when(
        F.size("spans") > 0, mask_spans(F.col("text"), F.col("spans"))
    ).otherwise(F.col("row.text"))
    return spans_df.select(
        *(
            (redacted if name == "text" else F.col("row")[name]).alias(name)
            for name in documents_df.columns
        )
    )


def _with_spans(df: DataFrame, model: SpanModel) -> DataFrame:
    text = F.col("text")
    contains_digit = F.col("numeric")
    df = df.withColumn("numeric", has_digit(text))
    df = df.withColumns(
        {
            "certain": find_base_spans(text, contains_digit),
            "proposed": candidates(text, contains_digit),
        }
    )

    margin_sql = boosting.build_margin_sql(
        model.forest, [f"span.features[{index}]" for index in range(model.n_features)]
    )
    probability_sql = (
        f"0.5D + 0.5D * tanh(({model.slope!r}D * {margin_sql} + {model.offset!r}D) / 2)"
    )
    fields = "span.kind, span.start, span.end"
    base_spans = F.expr(
        f"transform(certain, span -> struct({fields}, true AS base, 1D AS probability))"
    )
    scored_spans = F.expr(
        f"transform(proposed, span -> struct({fields}, false AS base, {probability_sql} AS probability))"
    )
    thresholds = F.create_map(
        *(F.lit(part) for pair in model.thresholds.items() for part in pair)
    )
    accepted_spans = F.filter(
        scored_spans, lambda span: span["probability"] >= thresholds[span["kind"]]
    )

    def span_sort_key(span: Column) -> list[Column]:
        return [span["start"], -span["end"], ~span["base"], -span["probability"]]

    def drop_nested_candidates(spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, index: span["base"] | (span["end"] > max_ends[index]),
            )

        return let(prefix_max_end(spans), filter_by_end)

    selected_spans = let(
        sort_array_by(F.concat(base_spans, accepted_spans), span_sort_key),
        drop_nested_candidates,
    )
    return df.select("row", "text", sort_spans(selected_spans, KINDS).alias("spans"))


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return float(threshold)
    return float("inf")
