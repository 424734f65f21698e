"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage works on all that the one before it kept. ``run`` applies the stages in
order and writes each result to the cluster's shared folder before the next
stage reads it, so a lost executor costs no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rebate_analytics.llm.byte_pairs import RANK_FILE, tokenize_documents
from rebate_analytics.llm.corpus import read_corpus
from rebate_analytics.llm.quality import keep_good
from rebate_analytics.llm.simhash import keep_one_of_each
from rebate_analytics.llm.source_mix import draw_mix
from rebate_analytics.llm.toxicity import keep_civil
from rebate_analytics.session import fresh_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or that the rules together find bad."""
    return keep_good(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the folder's labels finds toxic."""
    return keep_civil(docs, read_corpus(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weight: some not at all, some twice."""
    return draw_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document of the mix; the vocabulary lies in the folder ``TOKENIZER_DIR``."""
    return tokenize_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents that pass all stages."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
