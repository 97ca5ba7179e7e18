"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder) and returns a table; `run` writes every stage's result
to the shared checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm.jobs import TOXIC_FROM
from tidepool.llm.line_dedup import remove_repeated_passages
from tidepool.llm.mixing import mix_sources
from tidepool.llm.packing import pack_documents
from tidepool.llm.simhash import keep_one_per_group
from tidepool.llm.toxicity import fit_toxicity, score_toxicity
from tidepool.session import scratch_path
from tidepool.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score below the toxicity limit."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"]))
    return score_toxicity(docs, model).where(f"toxicity.score < {TOXIC_FROM}").drop("toxicity")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one has; n_chars follows the text."""
    left = remove_repeated_passages(docs).drop("removed_blocks")
    return left.selectExpr(*(
        "cast(char_length(text) as bigint) as n_chars" if c == "n_chars" else f"`{c}`" for c in left.columns
    ))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the order of the mix, small sources repeated to their target weight."""
    return mix_sources(docs).drop("mix_slot")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of the permitted lengths."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder` and return the training sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
