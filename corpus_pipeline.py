"""From raw documents to packed training sequences, one stage after another.

Each stage reads the whole table that the one before it wrote.  All but the last
return documents with the columns they came with.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wellcast.llm.bpe import tokenizer_file
from wellcast.llm.credentials import learn_formats, redact_secrets
from wellcast.llm.near_duplicates import near_duplicates
from wellcast.llm.packing import packed_pieces
from wellcast.llm.quality_classifier import fitted_model, keep_good
from wellcast.llm.rules import keep_passing
from wellcast.storage import write_table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``dropped``, which may be too large to broadcast."""
    return docs.join(dropped.select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the classifier takes for bad text; each row is judged by its own text."""
    return keep_good(docs, fitted_model(spark, tables_dir))


def apply_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules or come from a rejected host; each row is judged by its own text."""
    return keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave one document of each group of near-duplicates, which share 80% of their shingles or more.

    Rows without ``doc_id`` or words stay, and rows that share a ``doc_id`` stay or go together.
    """
    return without(docs, near_duplicates(docs, percent=80).where("doc_id <> component_id"))


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and count ``n_chars`` again, if there is such a column.  Null texts stay."""
    clean = redact_secrets(docs, learn_formats(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's tokens and their place in training sequences; a null text has its end token only."""
    return packed_pieces(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", apply_rules),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
