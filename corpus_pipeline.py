"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes all documents that the one before kept.  Its result is written as
Parquet and read back, so a lost executor never sends the job back to an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import divergence_rules, ngram_join, pattern_packing, pseudonyms, source_mixing
from tidepool.llm.tables import documents, stored
from tidepool.llm.tokens import read_tokenizer


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or unlike prose of any language."""
    return divergence_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near-duplicates, and one of its rows if they repeat.

    Documents without a doc_id belong to no group and stay.
    """
    kept = ngram_join.near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.filter("doc_id is null"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonyms.pseudonymised(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order the documents so that every stretch holds all sources in their target weights."""
    return source_mixing.mixed(docs, place="mix_place")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 2048, which follow the mix of sources."""
    pieces = pattern_packing.token_pieces(docs, read_tokenizer(), with_ids=True, place="mix_place")
    return pattern_packing.pack_in_order(pieces, "mix_place")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's table of documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
