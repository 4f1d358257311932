"""Convert raw documents to token IDs for training: filter by language, deduplicate, decontaminate, redact, encode.

Each stage takes (`spark`, `docs`, `sf_dir`), where `sf_dir` is the input table directory, and processes the full
output of the previous stage. All stages but the last preserve the input columns. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontamination, language_id, pii, simhash
from tillroll.llm.queries import RANKS_FILE, read
from tillroll.llm.texts import sanitise_text
from tillroll.llm.vocabularies import vocabulary_path
from tillroll.session import build_session
from tillroll.sources.scratch import materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as a language in the `lang` column, including null and empty texts."""
    return language_id.drop_unidentified(docs, language_id.train_text_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, and remove exact duplicate rows."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute `n_chars`."""
    return pii.redact(docs, pii.default_model(spark)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, and add `n_tokens` and a `lossless` flag from a round-trip decode check."""
    meta_cols = ["doc_id", "lang", "source", "n_chars"]
    texts = docs.select(
        *meta_cols, "text", F.sha2(sanitise_text(), 256).alias("digest")
    )
    encoded = byte_bpe.encode(
        texts,
        byte_bpe.load_model(vocabulary_path(RANKS_FILE)),
        [*meta_cols, "digest"],
        verify=True,
    )
    lossless = F.sha2("decoded", 256).eqNullSafe(F.col("digest")).alias("lossless")
    return encoded.select(
        *meta_cols,
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        lossless
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materialising each result to shared storage for the next stage to read."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    settings = parser.parse_args()
    run(build_session(), settings.data).write.parquet(settings.output)
