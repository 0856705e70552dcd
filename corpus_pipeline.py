"""Turn raw documents into token ids for language-model training, in five stages.

    python corpus_pipeline.py /data/corpus /data/tokens.parquet

Each stage takes the session, the documents that the stage before it kept, and the data folder, which
also holds the tables `labels` (toxicity) and `benchmark` (test items).
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.decontamination import drop_contaminated
from airlake.llm.language import keep_known_languages, train_language_model
from airlake.llm.simhash import keep_one_of_each
from airlake.llm.tokenizer import checked_ids
from airlake.llm.toxicity import drop_toxic, train_toxicity_model
from airlake.session import build_session, run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones teach."""
    return keep_known_languages(docs, train_language_model(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose most toxic passage makes them likely to be marked toxic."""
    return drop_toxic(docs, train_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs, shingle=4, distance=4)


def no_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; `intact` says that decoding gives the same bytes again."""
    encode = checked_ids(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = docs.select("doc_id", encode("text").alias("found"))
    return found.select("doc_id", F.size("found.ids").alias("n_tokens"), F.col("found.ids").alias("token_ids"), "found.intact")


STAGES = [
    ("language", known_languages),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each),
    ("decontamination", no_test_items),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each stage's result is written to the shared folder and read again."""
    folder, docs = run_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
