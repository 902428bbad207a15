"""From raw documents to token ids: five stages that each write a table for the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.llm.benchmark_overlap import drop_contaminated
from docket.llm.jobs import tokenizer_file
from docket.llm.language import UNDETERMINED, fit_languages, label_languages
from docket.llm.line_windows import remove_repeated_lines
from docket.llm.near_duplicates import keep_one_of_each
from docket.llm.storage import Workspace
from docket.llm.tokenize import encode
from docket.sources.tables import read_table

#: A document whose most likely language is less likely than this is in none of them.
MIN_LANGUAGE_SCORE = 0.3


def _free_name(docs: DataFrame, name: str) -> str:
    """A column name that the table does not use."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no known language."""
    label, score = _free_name(docs, "language_found"), _free_name(docs, "language_score")
    found = label_languages(docs, fit_languages(docs), label=label, score=score)
    return found.where((F.col(label) != UNDETERMINED) & (F.col(score) >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop passages of lines that an earlier document has, and documents that this leaves blank."""
    cleaned = remove_repeated_lines(docs).where(F.trim("text") != "")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by their token ids."""
    return encode(docs, tokenizer_file("byte_bpe_50k.json")).drop("text")


STAGES = [
    ("language", identify_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", decontaminate),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the token ids of those that stay."""
    work, docs = Workspace(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
