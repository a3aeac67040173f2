"""The text operators applied to a folder of tables, one function ``(spark, root)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.catalog import read_table
from payguard.llm import (
    alignment,
    chat,
    exact_dedup,
    hard_negatives,
    main_text,
    markov,
    mixing,
    near_duplicates,
    neighbours,
    pieces,
    quality_rules,
    sharding,
    toxicity,
)
from payguard.llm.tables import stored, training_row


def tokenizer_folder() -> str:
    """The folder of tokenizer files that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("set TOKENIZER_DIR to the folder of tokenizer files, or pass a path")
    return folder


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of ``documents`` with equal row counts and the same mixture of sources."""
    placed = sharding.interleaved_shards(read_table(spark, root, "documents"), shards=40)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts in ``documents``; the row with the largest id stays."""
    groups = exact_dedup.exact_groups(read_table(spark, root, "documents"), keep="largest")
    return groups.select(
        F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with sources weighted 5, 2, 1 in turn takes."""
    sizes = stored(mixing.document_sizes(read_table(spark, root, "documents")), "sizes")
    drawn = mixing.draws(sizes, mixing.source_targets(sizes)).withColumnRenamed("source", "of")
    taken = F.col("size") * mixing.copies(F.col("rate"), F.col("below"), F.col("id"))
    return sizes.join(drawn, F.col("source").eqNullSafe(F.col("of")) & (mixing.size_class(F.col("size")) == F.col("class"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), "source"
    )


def learning_labels(spark: SparkSession, root: str, name: str, folds: int, held_out: int, most: int = 60_000) -> DataFrame:
    """``id, label`` of the rows that learning may use, ``most`` at most, picked by a hash of the id.

    So bounded, the labels are sent to the documents and no text is shuffled.
    """
    labels = read_table(spark, root, "labels").where(training_row(F.col("doc_id"), folds, held_out))
    return labels.select(F.col("doc_id").alias("id"), F.col(name).cast("int").alias("label")).where("label is not null").orderBy(F.xxhash64("id"), "label").limit(most)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    labelled = docs.join(F.broadcast(learning_labels(spark, root, "toxic", 5, 0)), F.col("doc_id") == F.col("id")).select("text", "label")
    score = toxicity.fit_toxicity(labelled).score(F.col("text"))
    return docs.select("doc_id", (~training_row(F.col("doc_id"), 5, 0)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    scored = quality_rules.score_quality(read_table(spark, root, "documents"), learning_labels(spark, root, "quality", 4, 2))
    return scored.select(
        F.col("id").alias("doc_id"), (~training_row(F.col("id"), 4, 2)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    texts = read_table(spark, root, "pages").select("page_id", "url", main_text.extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_pieces(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Every document as piece ids, and whether they decode to the same text.

    The model defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    model = pieces.read_model(model_path or os.path.join(tokenizer_folder(), "piece_bpe_32k.model"))
    found = read_table(spark, root, "documents").select("doc_id", pieces.encode_checked(F.col("text"), model).alias("found"))
    return found.select("doc_id", "found.ids", F.coalesce(F.size("found.ids"), F.lit(0)).alias("n_pieces"), F.col("found.same").alias("round_trip"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """The component of near duplicates that each document belongs to."""
    found = near_duplicates.near_duplicates(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log likelihood under a hidden Markov model of six sevenths of them."""
    docs = read_table(spark, root, "documents")
    scored = markov.score(docs, docs.where(training_row(F.col("doc_id"), 7, 2)))
    return scored.withColumnRenamed("id", "doc_id").withColumn("held_out", ~training_row(F.col("doc_id"), 7, 2))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector of ``embeddings``."""
    vectors = read_table(spark, root, "embeddings")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def embedding_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Five positives for every hundredth row of ``embeddings`` and five hard negatives for each.

    Components count as whole 256ths. Rows with a null or non-finite component take no part.
    """
    wide = F.col("embedding").cast("array<double>")
    fine = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(wide, lambda x: F.floor(x * 256).cast("long"))
    points = embeddings.where(fine).select(F.col("vec_id").alias("id"), "label", whole.alias("vector"))
    return hard_negatives.hard_negatives(points, F.col("id") % 100 == 0)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What each formatted conversation reads back as."""
    return chat.read_back(chat.format_turns(conversations))


def document_alignments(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document.

    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` are read from ``folder``, by default TOKENIZER_DIR.
    """
    folder = folder or tokenizer_folder()
    files = [pieces.read_model(os.path.join(folder, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align(read_table(spark, root, "documents"), *files).withColumnRenamed("id", "doc_id")
