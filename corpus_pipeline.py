"""From raw documents to packed training sequences.

``python corpus_pipeline.py FOLDER OUT`` runs all stages over the tables in FOLDER and writes the sequences to OUT.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from crosstally.llm.common import stored, table
from crosstally.llm.decontamination import without_contaminated
from crosstally.llm.language_id import without_unknown_languages
from crosstally.llm.line_dedup import drop_repeated_lines
from crosstally.llm.packing import pack_documents
from crosstally.llm.shingle_join import one_of_each_group


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that they are labelled with; texts without letters go."""
    return without_unknown_languages(docs)


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that stand in an earlier place, exactly or nearly."""
    return drop_repeated_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no notable part of the test items in ``sf_dir``."""
    return without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 1024."""
    return pack_documents(docs)


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", fresh_lines),
    ("near copies", without_near_copies),
    ("benchmark decontamination", decontaminated),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each starts from what the one before has written."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
