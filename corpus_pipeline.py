"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept. ``run`` writes every stage's result to the shared folder and
reads it again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflat.llm.decontamination import drop_contaminated
from shopflat.llm.language import fit_on_rest, keep_identified
from shopflat.llm.lines import drop_repeated_lines
from shopflat.llm.ngram_join import keep_one_per_group
from shopflat.llm.packing import pack_documents
from shopflat.llm.staging import staged
from shopflat.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents whose text is in a language the labelled ones teach."""
    return keep_identified(docs, fit_on_rest(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes repeated lines out; documents with nothing else go."""
    cleaned = drop_repeated_lines(docs)
    emptied = (F.col("lines_removed") > 0) & ~F.col("text").rlike(r"\S")
    cleaned = cleaned.where(~F.coalesce(emptied, F.lit(False))).drop("lines_removed")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the tokenised documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
