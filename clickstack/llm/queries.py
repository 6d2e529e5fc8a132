"""The operators of this package applied to the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstack.llm import (
    exact_copies,
    language_id,
    main_text,
    merkle_manifest,
    mixing,
    near_copies,
    packing,
    private_data,
    repeated_passages,
    secret_scan,
    similar_sets,
    spelling_variants,
    vector_search,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the four fifths of documents that are not held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copies.near_copy_classes(table(spark, folder, "documents"))


def _joined(spans: Column, kind) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def _count(spans: Column | str, wanted: str | int) -> Column:
    """How many spans have the wanted kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == wanted)).cast("long")


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    docs = table(spark, folder, "documents")
    found = private_data.find_private_data(docs, private_data.fit(docs))
    exact = F.filter("spans", lambda s: s["exact"])
    counts = [_count(exact, kind).alias(f"n_{kind}") for kind in private_data.KINDS]
    return found.select(
        "doc_id", *counts,
        F.sha2(_joined(exact, lambda s: s["kind"]), 256).alias("base_sha256"),
        _joined(F.col("spans"), lambda s: s["kind"]).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    plan = mixing.mixing_plan(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays for its text, through a new digest index."""
    docs = table(spark, folder, "documents")
    index = exact_copies.new_index(spark, docs)
    groups = exact_copies.find_copies(docs, index)
    index.close()
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document, and how many look live."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    opaque = secret_scan.KINDS.index("opaque")
    named = F.filter("spans", lambda s: s["kind"] < opaque)
    names = F.array(*map(F.lit, secret_scan.KINDS))

    def kind(span: Column) -> Column:
        return F.element_at(names, span["kind"] + 1)

    counts = [_count("spans", i).alias(f"n_{name}") for i, name in enumerate(secret_scan.KINDS[:opaque])]
    return found.select(
        "doc_id", *counts,
        F.sha2(_joined(named, kind), 256).alias("base_sha256"),
        _joined(F.col("spans"), kind).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    return packing.packed(table(spark, folder, "documents"), tokenizer_file())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and a digest of the rest."""
    return repeated_passages.without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document among those that share at least four fifths of their five-word runs."""
    return similar_sets.similar_classes(table(spark, folder, "documents"))


def checked_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The digest tree of all documents, checked against a copy in which every second document may have lost its line breaks."""
    docs = table(spark, folder, "documents")
    fields = ("doc_id", "source", "lang", "n_chars")
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaf = merkle_manifest.leaf_digest(*map(F.col, fields), F.col("text"))
    found = merkle_manifest.leaf_digest(*map(F.col, fields), F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    return merkle_manifest.manifest(docs.select("doc_id", "source", leaf.alias("leaf"), found.alias("found")))


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every word of six letters or more that occurs five times, with planted misspellings."""
    counts = spelling_variants.word_counts(table(spark, folder, "documents"), shortest=6, noise=199)
    return spelling_variants.spelling_variants(counts.where("n >= 5"))
