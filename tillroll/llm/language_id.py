"""Language identification that combines four signals using Bayes' rule.

    P(language | row)  ~  P(text | language) P(declared | language) P(suffix | language) P(language | host)

The text likelihood comes from a naive Bayes model of character trigrams. The other three terms are estimated from
the corpus by aggregating text-only predictions per declared language, domain suffix, domain and host. As a result,
declarations hard-coded by templates carry little weight, and a small host's prior is smoothed towards its domain's,
which is in turn smoothed towards the corpus prior.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.joins import salted_lookup_join
from tillroll.llm.spans import let
from tillroll.llm.texts import (
    map_texts,
    iter_text_chunks,
    row_key,
    small_batches,
    sanitise_text,
    exclude_by_key,
)
from tillroll.llm.urls import extract_host
from tillroll.llm.words import Alphabet, hash_multipliers
from tillroll.sources.scratch import materialise

UNDETERMINED = "und"
MAX_EXAMPLES = 1000
MAX_LANGUAGES = 255
MIN_CONFIDENCE = 0.65

# Top-level domains of countries with one dominant written language.
DOMAIN_SUFFIXES_BY_LANGUAGE = {
    "ar": "ae eg sa",
    "de": "at de",
    "en": "au gov ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

_LETTERS = r"\p{L}\p{M}"
_BUCKET_BITS = 16
_HASH_MULTIPLIERS = hash_multipliers("trigram", 3).astype(np.uint32)
# Probability mass reserved for trigrams not seen in a language's training examples.
_TRIGRAM_SMOOTHING = 0.01
# Strength of the parent prior as a row pseudo-count, and the assumed accuracy of a hint before any rows are observed.
_PRIOR_ROWS = 20.0
_HINT_RELIABILITY = 0.8


@dataclass(frozen=True)
class TextModel:
    """Per-language log probabilities for each trigram hash bucket, at most 64 MB in total.

    The last language is `UNDETERMINED`. Its distribution is uniform, so it scores highest on unknown languages.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_text_model(
    labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> TextModel:
    """Fit the model on at most `max_examples` distinct texts per `lang`, sampled by hash. Null labels are ignored."""
    texts_df = labelled_df.select(F.col("lang").cast("string"), sanitise_text()).filter(
        F.col("lang") != UNDETERMINED
    )
    row_counts = dict(
        texts_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = sorted(row_counts)
    fractions = F.lit(
        [2 * max_examples / row_counts[language] for language in languages]
    ).cast("array<double>")
    label = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    ).cast("int")
    hashed_df = texts_df.select(
        label.alias("label"), "text", (F.xxhash64("text") / 2.0**64 + 0.5).alias("lot")
    )
    # Oversample by about 2x, then find each label's exact cutoff by aggregating only the hashes, not the texts.
    hashed_df = materialise(
        hashed_df.filter(F.col("lot") <= F.get(fractions, "label")).distinct()
    )
    hash_cutoff = F.array_max(
        F.slice(F.sort_array(F.collect_list("lot")), 1, max_examples)
    ).alias("last")
    sample_df = hashed_df.join(
        F.broadcast(hashed_df.groupBy("label").agg(hash_cutoff)), "label"
    ).filter("lot <= last")

    shape = (len(languages) + 1, 1 << _BUCKET_BITS)
    alphabet = Alphabet(_LETTERS)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(shape, np.int64)
        for batch in batches:
            for index, text in zip(batch["label"].to_pylist(), batch["text"]):
                for buckets in _iter_trigram_buckets(text.as_py(), alphabet):
                    np.add.at(partition_counts[index], buckets, 1)
        yield pa.record_batch(
            [np.flatnonzero(partition_counts), partition_counts[partition_counts > 0]],
            names=["cell", "n"],
        )

    with small_batches(labelled_df.sparkSession):
        sparse_counts = (
            sample_df.mapInArrow(count_trigrams, "cell bigint, n bigint")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
    counts = np.zeros(shape, np.float32)
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    counts[-1] = 1
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        (*languages, UNDETERMINED),
        np.log((1 - _TRIGRAM_SMOOTHING) * frequencies + _TRIGRAM_SMOOTHING / shape[1]),
    )


def page_language_hints() -> list[Column]:
    """Return hint columns for web pages: the `declared` language from `html` and the `host` from `url`."""
    pattern = r"""(?i)<(?:html(?=\s)[^<>]*?[\s:]lang|meta(?=[^<>]*content-language)[^<>]*?\scontent)\s*=\s*["']?([a-z]+)"""
    return [
        F.regexp_extract("html", pattern, 1).alias("declared"),
        extract_host(F.col("url")).alias("host"),
    ]


def document_language_hints() -> list[Column]:
    """Return hint columns for plain documents, using `source` as the `host`.

    `declared` is null because `lang` is the training label.
    """
    return [
        F.lit(None).cast("string").alias("declared"),
        F.col("source").cast("string").alias("host"),
    ]


def identify_languages(
    df: DataFrame,
    model: TextModel,
    keep_cols: Sequence[str],
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Predict each row's language from its `text`, `declared` and `host` columns.

    Returns `keep_cols` plus `language`, `confidence` and `accepted`. A row is accepted if its predicted language is
    known and has a posterior of at least `min_confidence`. Text without letters, including null and empty text, is
    undetermined with confidence 0. Null, empty and unknown hints are ignored, and a row's own text is excluded from
    its host prior. Texts are not truncated, ties are broken alphabetically, duplicate rows are preserved and other
    columns are ignored.
    """
    languages = F.lit(list(model.languages))
    declared = F.lower(F.regexp_extract("declared", "^[A-Za-z]*", 0))
    host = F.nullif(
        F.regexp_replace(F.lower("host"), r"^.*@|\.?(?::\d*)?\z", ""), F.lit("")
    )
    valid_declared = F.when(F.array_contains(languages, declared), declared)
    input_df = df.select(
        F.struct(*keep_cols).alias("row"),
        valid_declared.alias("declared"),
        host.alias("host"),
        sanitise_text(),
    )
    alphabet = Alphabet(_LETTERS)
    likelihoods_df = map_texts(
        input_df,
        "fit array<double>",
        lambda text: _log_likelihoods(text, model, alphabet),
    )
    with small_batches(df.sparkSession):
        scored_df = materialise(likelihoods_df)

    posterior_df = _with_posterior(
        scored_df.withColumn("vote", _softmax(F.col("fit"))), model.languages
    )
    max_posterior = F.array_max("posterior")
    language = F.get(
        languages, F.array_position("posterior", max_posterior).cast("int") - 1
    )
    return posterior_df.select(
        "row.*",
        F.coalesce(language, F.lit(UNDETERMINED)).alias("language"),
        F.coalesce(F.round(max_posterior, 6), F.lit(0.0)).alias("confidence"),
        F.coalesce(
            (language != UNDETERMINED) & (max_posterior >= min_confidence), F.lit(False)
        ).alias("accepted"),
    )


def drop_unidentified(
    documents_df: DataFrame,
    model: TextModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Keep documents with an accepted language, optionally restricted to `wanted`. All columns are preserved.

    A model trained without labels accepts every text that contains letters.
    """
    predictions_df = identify_languages(
        documents_df.select(row_key(), "text", *document_language_hints()),
        model,
        ["key"],
        min_confidence,
    )
    is_accepted = (
        F.col("accepted") if len(model.languages) > 1 else F.col("confidence") > 0
    )
    should_keep = is_accepted & (
        F.lit(True) if wanted is None else F.col("language").isin(*wanted)
    )
    return exclude_by_key(
        documents_df, materialise(predictions_df.filter(~should_keep).select("key"))
    )


def _with_posterior(df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Compute each row's `posterior` from its hints, text log likelihoods (`fit`) and text-only prediction (`vote`)."""
    vote_sums = F.array(
        *(F.sum(F.col("vote")[index]) for index in range(len(languages)))
    ).alias("vote")
    sites_df = materialise(
        df.filter(F.col("fit").isNotNull()).groupBy("host", "declared").agg(vote_sums)
    )
    corpus_counts = (
        np.array([total or 0.0 for total in sites_df.agg(vote_sums).first().vote]) + 1
    )
    corpus_prior = F.lit((corpus_counts / corpus_counts.sum()).tolist())
    suffix = F.nullif(
        F.regexp_extract("host", r"\.([a-z]{2,3})\z", 1), F.lit("")
    ).alias("suffix")
    # A registered domain has two labels, or three under a public suffix such as co.uk.
    domain = F.regexp_extract(
        "host", r"(?<![^.])[^.]*+(?:\.(?:ac|co|com|gov|org)\.[a-z]{2}|\.[^.]*+)?\z", 0
    )

    def estimate_likelihoods(
        hint: Column, hints_by_language: dict[str, list[str]], col_name: str
    ) -> DataFrame:
        """Estimate P(hint | language), up to a constant factor, as P(language | hint) / P(language)."""
        hint_counts_df = sites_df.groupBy(hint.alias(col_name)).agg(vote_sums)
        indicators = F.array(
            *(
                F.col(col_name).isin(hints_by_language.get(language, [])).cast("double")
                for language in languages
            )
        )
        hint_prior = _dirichlet_posterior_mean(
            indicators, corpus_prior, (1 - _HINT_RELIABILITY) / _HINT_RELIABILITY
        )
        ratios = F.zip_with(
            _dirichlet_posterior_mean(F.col("vote"), hint_prior),
            corpus_prior,
            lambda conditional, marginal: conditional / marginal,
        )
        return hint_counts_df.select(col_name, ratios.alias(f"by_{col_name}"))

    by_declared_df = estimate_likelihoods(
        F.col("declared"), {language: [language] for language in languages}, "declared"
    )
    by_suffix_df = estimate_likelihoods(
        suffix,
        {
            language: suffixes.split()
            for language, suffixes in DOMAIN_SUFFIXES_BY_LANGUAGE.items()
        },
        "suffix",
    )
    hosts_df = sites_df.groupBy("host").agg(vote_sums).withColumn("domain", domain)
    domains_df = (
        hosts_df.groupBy("domain").agg(vote_sums).withColumnRenamed("vote", "of_domain")
    )
    hosts_df = salted_lookup_join(
        hosts_df.withColumnRenamed("vote", "of_host"), domains_df, "domain", "host"
    )

    # The hint tables are small enough to broadcast: at most 256 languages and 18,252 two- or three-letter suffixes.
    df = salted_lookup_join(df, hosts_df, "host", "row").select("*", suffix)
    df = df.join(F.broadcast(by_declared_df), "declared", "left").join(
        F.broadcast(by_suffix_df), "suffix", "left"
    )
    other_host_counts = F.zip_with(
        "of_domain", "of_host", lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    other_row_counts = F.zip_with(
        "of_host", "vote", lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    prior = F.coalesce(
        _dirichlet_posterior_mean(
            other_row_counts, _dirichlet_posterior_mean(other_host_counts, corpus_prior)
        ),
        corpus_prior,
    )
    ones = F.lit([1.0] * len(languages))
    log_posterior = F.col("fit")
    for factors in (
        prior,
        F.coalesce("by_declared", ones),
        F.coalesce("by_suffix", ones),
    ):
        log_posterior = F.zip_with(
            log_posterior, factors, lambda acc, factor: acc + F.log(factor)
        )
    return df.select("row", _softmax(log_posterior).alias("posterior"))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalise_weights(weights: Column) -> Column:
    return let(
        weights,
        lambda values: let(
            _array_sum(values), lambda total: F.transform(values, lambda x: x / total)
        ),
    )


def _dirichlet_posterior_mean(
    counts: Column, prior: Column, strength: float = _PRIOR_ROWS
) -> Column:
    """Return the Dirichlet posterior mean of `counts`, with `strength` pseudo-counts distributed as `prior`."""
    return _normalise_weights(
        F.zip_with(
            counts, prior, lambda count, probability: count + strength * probability
        )
    )


def _softmax(log_weights: Column) -> Column:
    """Convert log weights to probabilities."""

    def shifted_exp(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_value: F.transform(
                values, lambda value: F.exp(value - max_value)
            ),
        )

    return _normalise_weights(let(log_weights, shifted_exp))


def _log_likelihoods(
    text: str, model: TextModel, alphabet: Alphabet
) -> np.ndarray | None:
    """Return per-language log likelihoods relative to the uniform model, or None if the text has no letters.

    Each letter appears in three trigrams, so the result is divided by three.
    """
    total, count = np.zeros(len(model.languages)), 0
    for buckets in _iter_trigram_buckets(text, alphabet):
        total += model.log_probabilities.take(buckets, axis=1).sum(axis=1)
        count += len(buckets)
    return (total + count * _BUCKET_BITS * log(2)) / 3 if count else None


def _iter_trigram_buckets(text: str, alphabet: Alphabet) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the trigrams centred on each letter, in chunks of bounded size."""
    for chunk in iter_text_chunks(text):
        codes = alphabet.fold(f" {chunk} ")
        hashes = (
            codes[:-2] * _HASH_MULTIPLIERS[0]
            + codes[1:-1] * _HASH_MULTIPLIERS[1]
            + codes[2:] * _HASH_MULTIPLIERS[2]
        )
        yield (hashes[codes[1:-1] != 0] >> (32 - _BUCKET_BITS)).astype(np.intp)
