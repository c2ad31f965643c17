"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes what the stage before it kept, and all but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import byte_bpe, decontaminate, quality_rules, simhash, suffixes
from feedline.llm.text import read_documents
from feedline.plans.sizing import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def keep_one_of_each_document(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur twice.

    A character that loses some of its bytes goes too, as do replacement characters in a
    text that is cut. Documents of which nothing is left are dropped; ``n_chars`` follows
    the new text.
    """
    cut = suffixes.remove_repeats(docs)
    touched, text = F.size("removed_runs") > 0, F.expr("replace(make_valid_utf8(cast(kept_bytes as string)), decode(unhex('EFBFBD'), 'UTF-8'), '')")
    changed = {"text": F.when(touched, text).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(touched, F.length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.where(~touched | (F.octet_length("kept_bytes") > 0)).withColumns(changed).select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    return decontaminate.drop_contaminated(docs, decontaminate.read_benchmark(spark, folder))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of what is left."""
    return byte_bpe.document_tokens(spark, docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_document),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_documents),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage reads it."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
