"""The text operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    bpe, collocations, decontaminate, lines, main_text, mixing, nearest, personal_data, quality, simhash, substrings, token_counts,
)
from orderlake.sources.tables import read_table


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return token_counts.token_report(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_report(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to,
    to compare encodings without storing them."""
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 35 words that occur
    again, and a digest of the words that remain."""
    kept = substrings.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, without menus, adverts and comments."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents after every line that repeats an earlier one, also with
    small changes, is removed."""
    return lines.without_repeated_lines(read_table(spark, data_dir, "documents"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in every document, plain or disguised."""
    return personal_data.personal_data_report(read_table(spark, data_dir, "documents"))


def benchmark_questions_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, with the share of it they hold."""
    return decontaminate.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was kept from training."""
    found = quality.scored(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return found.select("doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by inner product."""
    return nearest.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus
    takes, when the sources weigh 3, 1 and 2 in turn and none is used more than twice."""
    return mixing.taken_words(read_table(spark, data_dir, "documents"))


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
