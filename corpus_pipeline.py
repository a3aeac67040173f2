"""From raw documents to training tokens in five stages, each written before the next reads it.

Every stage is ``(spark, docs, root) -> DataFrame``. ``root`` is the folder of
tables; only the first stage reads another one there, the labels it learns from.
All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.catalog import read_table
from payguard.llm import exact_dedup, mixing, near_duplicates, pieces, queries, toxicity
from payguard.llm.tables import stored


def _one_of_repeated(rows: DataFrame, docs: DataFrame, same: list[str]) -> DataFrame:
    """``rows`` with one row for equal ``same`` columns where ``docs`` repeats an id; null ids are left alone."""
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.take(1):
        return rows
    return rows.join(repeated, "doc_id", "left_anti").unionByName(rows.join(repeated, "doc_id", "left_semi").dropDuplicates(same))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity, those with an empty or null text included."""
    labels = queries.learning_labels(spark, root, "toxic", 5, 0)
    raw = read_table(spark, root, "documents")
    model = toxicity.fit_toxicity(raw.join(F.broadcast(labels), raw["doc_id"] == labels["id"]).select("text", "label"))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    groups = exact_dedup.exact_groups(docs, keep="largest")
    stay = groups.where("kept").select(F.col("id").alias("__id")).distinct()
    return _one_of_repeated(docs.join(stay, docs["doc_id"].eqNullSafe(stay["__id"]), "left_semi"), docs, ["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each component of near duplicates, the one with the smallest id."""
    found = near_duplicates.near_duplicates(docs)
    leave = found.where("id != component").select(F.col("id").alias("__id")).distinct()
    return _one_of_repeated(docs.join(leave, docs["doc_id"] == leave["__id"], "left_anti"), docs, ["doc_id"])


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mixture of sources takes them; see ``mixing.mix`` for nulls and repeated rows."""
    sizes = stored(mixing.document_sizes(docs), "sizes")
    return mixing.mix(docs, stored(mixing.draws(sizes, mixing.source_targets(sizes)), "draws"))


def to_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id, source, ids``: every row as SentencePiece ids, null for a null text."""
    model = pieces.read_model(os.path.join(queries.tokenizer_folder(), "piece_bpe_32k.model"))
    return docs.select("doc_id", "source", pieces.encode(F.col("text"), model).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("sentencepiece", to_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
