"""A training corpus from raw documents: language, exact copies, near copies, mix, and packed sequences.

Every stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
each result as Parquet in the shared work folder and hands it to the next stage.
All stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from clickstack.llm import exact_copies, language_id, mixing, near_copies, packing
from clickstack.llm.queries import table, tokenizer_file
from clickstack.llm.staging import collected, discard, staged


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def tidied(stage: Stage) -> Stage:
    """A stage whose intermediate tables go when the next one starts, as its result has been written by then."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        discard(spark)
        with collected():
            return stage(spark, docs, folder)

    return run_stage


@tidied
def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; texts that are null or hold no letter go."""
    found = language_id.predicted("text", language_id.fit(docs))
    return docs.where(found["lang_pred"] != language_id.UNDETERMINED)


@tidied
def one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text, through a new digest index."""
    index = exact_copies.new_index(spark, docs)
    kept = exact_copies.without_copies(docs, index)
    index.close()
    return kept


@tidied
def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each class of near copies."""
    return near_copies.without_near_copies(docs)


@tidied
def in_proportion(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents left out or repeated until the sources stand in their target proportions."""
    return mixing.mixed(docs)


def in_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces, each with its place in a sequence of 2048 tokens."""
    discard(spark)
    return packing.packed(docs, tokenizer_file())


STAGES = [
    ("language", in_known_language),
    ("exact copies", one_of_equal_texts),
    ("near copies", one_of_near_copies),
    ("mix", in_proportion),
    ("sequences", in_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
