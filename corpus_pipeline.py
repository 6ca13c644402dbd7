"""Corpus pipeline: raw documents to the token ids of a weighted, clean training mix.

Each stage takes the documents that the stage before it kept and is written as
Parquet before the next one starts, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vectorloom.llm.byte_bpe import encode_documents
from vectorloom.llm.mixing import mixed_documents
from vectorloom.llm.ngram_join import without_near_copies
from vectorloom.llm.quality_model import good_documents
from vectorloom.llm.secret_scan import fit_secret_model, labelled_findings, redact_secrets
from vectorloom.session import materialize, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return redact_secrets(docs, fit_secret_model(labelled_findings(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their source takes them."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids, and where each token begins, in place of the texts."""
    return encode_documents(docs).select("doc_id", "lang", "source", "token_ids", "token_starts")


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", keep_one_of_near_copies),
    ("secrets", remove_secrets),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
