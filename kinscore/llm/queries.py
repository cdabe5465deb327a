"""Predefined queries that each apply one operator, with production settings, to a full table in a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from kinscore.llm.embedding_dedup import near_duplicate_vectors
from kinscore.llm.exact_dedup import find_exact_duplicates
from kinscore.llm.jaccard import near_duplicates
from kinscore.llm.language import LanguageModel
from kinscore.llm.mixing import round_robin_weights, mix_sources
from kinscore.llm.packing import chunk_documents, pack_sequences
from kinscore.llm.quality import QualityModel
from kinscore.llm.substrings import remove_duplicate_substrings
from kinscore.llm.token_files import write_token_files
from kinscore.llm.tokens import get_tokenizer_path
from kinscore.llm.url_filter import RULE_SCHEMA, apply_url_rules
from kinscore.sources.scratch import new_scratch_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
FILE_END_ID = 2
SEQUENCE_END_ID = 1
SEQUENCE_LENGTH = 4096
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3

# Each rule is a (verdict, host, path) tuple.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of document ids held out from training. It is false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and report which copy is kept for each document."""
    return find_exact_duplicates(read_table(spark, folder)).drop("text_hash")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host and path, and the rule that allows or blocks it."""
    return apply_url_rules(
        read_table(spark, folder, "pages"),
        spark.createDataFrame(URL_RULES, RULE_SCHEMA),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix the same size as the corpus."""
    return mix_sources(
        read_table(spark, folder), round_robin_weights(SOURCE_WEIGHTS)
    ).documents.drop("text_hash")


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return near_duplicates(read_table(spark, folder)).drop("text_hash")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels outside the holdout set."""
    docs = read_table(spark, folder)
    model = QualityModel.fit(
        docs, read_table(spark, folder, "labels").filter(~held_out())
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return model.score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs = read_table(spark, folder)
    model = LanguageModel.fit(docs.filter(col("doc_id").isNotNull() & ~held_out()))
    return model.predict(docs).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Link and group near-duplicate embeddings within each label, using a cosine similarity threshold of 0.98."""
    return near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), within=["label"]
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's location, length and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    token_files = write_token_files(
        read_table(spark, folder),
        output_path,
        get_tokenizer_path(TOKENIZER_FILENAME),
        FILE_END_ID,
    )
    return _with_checksum(token_files.documents())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in duplicate passages of at least 35 words, and hash the remaining text."""
    cleaned = remove_duplicate_substrings(read_table(spark, folder))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document chunk in training sequences of 4,096 tokens."""
    return build_packing_plan(read_table(spark, folder))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of ``SEQUENCE_LENGTH``, replacing each chunk's token ids with their checksum."""
    chunks = chunk_documents(
        docs, get_tokenizer_path(TOKENIZER_FILENAME), SEQUENCE_END_ID, SEQUENCE_LENGTH
    )
    return pack_sequences(_with_checksum(chunks), SEQUENCE_LENGTH)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
