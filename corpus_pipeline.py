"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages but the last
return input rows with every column preserved, regardless of column names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinscore.llm.exact_dedup import drop_exact_duplicates
from kinscore.llm.frames import stores_only_its_result
from kinscore.llm.jaccard import drop_near_duplicates
from kinscore.llm.language import LanguageModel
from kinscore.llm.mixing import round_robin_weights, mix_sources
from kinscore.llm.queries import SOURCE_WEIGHTS, build_packing_plan, read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labeled rows and keep texts more likely than not to be in a known language.

    Rows with a null ``lang`` are classified like any other. Texts that are null or contain no letters are dropped.
    If no row has a language label, all texts are dropped.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group (nulls last). Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their weights. Emit at most three copies of a row, none if it has no words."""
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS)).apply_to(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into sequences. A null text yields only the end token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("jaccard_dedup", drop_near_copies),
    ("source_mix", mix),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared folder."""

    @stores_only_its_result
    def apply_stages(docs: DataFrame, stages: list) -> DataFrame:
        *upstream_stages, (_, last_stage) = stages
        return last_stage(
            spark,
            apply_stages(docs, upstream_stages) if upstream_stages else docs,
            sf_dir,
        )

    return apply_stages(read_table(spark, sf_dir), STAGES)
