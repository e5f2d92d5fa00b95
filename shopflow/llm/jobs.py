"""The operators bound to a folder of tables: functions of ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.llm.block_search import top_matches
from shopflow.llm.centroid_clusters import cluster_report
from shopflow.llm.chat_repair import repaired_chats
from shopflow.llm.collocations import collocations
from shopflow.llm.language_id import held_out_languages
from shopflow.llm.near_copies import near_copy_components
from shopflow.llm.packing import packed
from shopflow.llm.personal_data import personal_data_spans
from shopflow.llm.pieces import encoding_digests, read_model
from shopflow.llm.repeated_passages import kept_digests
from shopflow.llm.shards import document_shards
from shopflow.llm.text_likelihood import held_out_likelihoods
from shopflow.llm.vector_tree import nearest_vectors
from shopflow.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name, spark))


def run_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch and slot of every piece of every document."""
    return packed(_table(spark, base_dir, "documents"))


def run_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every chat turn with its repaired role, rendered."""
    return repaired_chats(_table(spark, base_dir, "conversations"))


def run_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, a third of them held out from training."""
    return held_out_languages(_table(spark, base_dir, "documents"))


def run_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and hash of every document's tokens, with both checks of the tokenizer."""
    return encoding_digests(_table(spark, base_dir, "documents"), read_model())


def run_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return document_shards(_table(spark, base_dir, "documents"))


def run_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts, spans and a digest of the strict ones."""
    return personal_data_spans(_table(spark, base_dir, "documents"))


def run_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of near-duplicate documents, and which document of each stays."""
    return near_copy_components(_table(spark, base_dir, "documents"))


def run_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likelihood of every document, a tenth of them held out from training."""
    return held_out_likelihoods(_table(spark, base_dir, "documents"))


def run_nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest vectors found for every twentieth one."""
    return nearest_vectors(_table(spark, base_dir, "embeddings"), "vec_id % 20 = 0")


def run_top_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact best matches of every fiftieth vector."""
    return top_matches(_table(spark, base_dir, "embeddings"), "vec_id % 50 = 0")


def run_centroid_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every vector after ten rounds of exact k-means."""
    return cluster_report(_table(spark, base_dir, "embeddings"))


def run_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    return kept_digests(_table(spark, base_dir, "documents"))


def run_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_table(spark, base_dir, "documents"))
