"""Prepares the documents of a data folder for training a language model.

Each stage takes the documents that the stage before it kept and returns
documents with the same columns; the last one writes token records and
returns where each document lies in them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.decontamination import drop_contaminated
from marketlake.llm.mixing import cycled_weights, take_mix
from marketlake.llm.quality import keep_good_documents, trusted_documents
from marketlake.llm.records import TOKENIZER_FILE, token_spans
from marketlake.llm.simhash import drop_near_duplicates
from marketlake.session import materialize, scratch_path
from marketlake.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like those labelled as good."""
    return keep_good_documents(docs, trusted_documents(read_table(spark, data_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose three-word SimHash fingerprints differ in at most two bits."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their weights, none more than three times."""
    return take_mix(docs, cycled_weights(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token records of the mix below the shared folder, described per document."""
    return token_spans(docs, scratch_path(spark, "token-records"),
                       os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix_by_weight),
    ("token records", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; what each returns is stored before the next one starts."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
