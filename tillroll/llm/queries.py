"""Predefined queries that run the corpus operators on a data directory. Each takes (`spark`, `data_dir`).

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url,
html), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding). Long outputs are returned as SHA-256 digests
so that runs are easy to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_bpe,
    decontamination,
    html_extraction,
    language_id,
    pii,
    secret_scan,
    simhash,
    top_k,
)
from tillroll.llm.pii_candidates import BASE_KINDS
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.url_filters import ALLOW, BLOCK, UrlRule, apply_url_rules
from tillroll.llm.vocabularies import vocabulary_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024

# Brute-force reference implementation of `nearest_vectors` in DuckDB SQL.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights learned from pages labelled by their HTML landmarks."""
    pages = read(spark, data_dir, "pages")
    texts = html_extraction.extract_main_text(pages, _learn_page_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.group_near_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    return decontamination.flag_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL and its alias URLs."""
    return apply_url_rules(read(spark, data_dir, "pages"), URL_RULES)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and each page's main text. Rows have a `doc_id` or a `page_id`."""
    documents = read(spark, data_dir, "documents")
    pages = read(spark, data_dir, "pages")
    with_hints = pages.select("page_id", "html", *language_id.page_language_hints())
    articles = html_extraction.extract_main_text(
        with_hints, _learn_page_weights(pages), ["page_id", "declared", "host"]
    )
    texts = documents.select(
        "doc_id", "text", *language_id.document_language_hints()
    ).unionByName(articles, True)
    return language_id.identify_languages(
        texts, language_id.train_text_model(documents), ["doc_id", "page_id"]
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the definite (`base`) matches."""
    detections = pii.detect_pii(
        read(spark, data_dir, "documents"), pii.default_model(spark)
    )
    return _build_span_report(
        detections, F.filter("spans", lambda span: span["base"]), BASE_KINDS
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context window."""
    counts = count_tokens(
        read(spark, data_dir, "documents"),
        vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    model = byte_bpe.load_model(vocabulary_path(RANKS_FILE, tokenizer_dir))
    return byte_bpe.encode(
        read(spark, data_dir, "documents"), model, verify=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document, with counts and a digest for the three generic base rules."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    detections = secret_scan.find_secrets(read(spark, data_dir, "documents"))
    return _build_span_report(
        detections,
        F.filter("spans", lambda span: span["kind"].isin(base_kinds)),
        base_kinds,
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, after quantising to steps of 1/64."""
    vectors = top_k.quantise(read(spark, data_dir, "embeddings"), scale=64)
    return top_k.top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def _learn_page_weights(pages: DataFrame) -> html_extraction.Weights:
    return html_extraction.learn_weights(html_extraction.label_by_landmarks(pages))


def _build_span_report(
    df: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans("base"), 256).alias("base_sha256")
    return df.withColumn("base", base_spans).select(
        "doc_id", *map(count, kinds), digest, format_spans("spans").alias("spans")
    )
