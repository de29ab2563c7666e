"""The text jobs over a folder of Parquet tables, with production settings.

Each takes a session and the folder, reads ``documents``, ``pages``, ``labels``
or ``embeddings`` there and returns a table of ids and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (exact_duplicates, language, licenses, main_text, mixing, near_duplicates, packing,
                            repeated_passages, sharding, top_k, toxicity)
from tallyspark.llm._tables import few


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: places of the basic phrases, and
    labels with and without edited notices."""
    basic, every = F.filter("notices", lambda n: n.basic), F.col("notices")
    labels = [F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda n: n.label))), ",")
              for found in (basic, every)]
    starts = F.transform(basic, lambda n: n.word)
    return licenses.find_notices(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(basic).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels[0].alias("base_labels"), labels[1].alias("labels"),
        F.coalesce(F.array_max(F.transform(every, lambda n: n.score)), F.lit(0.0)).alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.main_text(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def _fold(folds: int) -> Column:
    """One of ``folds`` parts of the documents, by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of a third are held out."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_fold(3) != 1)
    return toxicity.toxicity(docs, toxicity.train(docs, labels)).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth is held out from learning."""
    docs = _table(spark, folder, "documents")
    return language.identify(docs, language.learn(docs.where(_fold(5) != 0))).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its class of near-duplicates and its number of links."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", "class_id", "n_links", "class_size", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the weighted mix of sources takes of each document."""
    plan = mixing.plan_mix(_table(spark, folder, "documents"))
    by_source = spark.createDataFrame([(s, plan.sizes[s], plan.wanted[s]) for s in plan.sizes],
                                      "source string, source_size long, target double")
    taken = mixing.mix(plan).withColumn("source", F.col("members")[0])
    return taken.join(few(by_source), taken.source.eqNullSafe(by_source.source)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def unrepeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that stay of each document without passages of 35 words that
    repeat, as a digest."""
    return repeated_passages.remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its group of equal texts and the one that stays."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packing.pack(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal size, and each document's place in its shard."""
    return sharding.shard(_table(spark, folder, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
