"""Pipeline that turns raw documents into training shards.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Stages preserve all input columns, regardless of their names;
the last stage adds ``shard`` and ``slot``. No stage truncates text, and empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.distributed.workspace import keeps_only_result
from guildbook.llm.decontamination import drop_contaminated
from guildbook.llm.mixing import cyclic_weights, mix_sources
from guildbook.llm.near_dedup import drop_near_duplicates
from guildbook.llm.quality import resample_by_quality
from guildbook.llm.queries import N_SHARDS, read_table
from guildbook.llm.sharding import assign_shards, sort_by_shard


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling.

    Null and blank texts are dropped. Duplicate rows are kept or dropped together.
    """
    return resample_by_quality(docs, read_table(spark, sf_dir, "labels")).documents()


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% five-word shingle similarity).

    Identical rows are deduplicated. Rows with a null id or no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. Only text is compared; null text is kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 (nulls last), sampling each row up to three times."""
    return mix_sources(docs, cyclic_weights(docs)).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a unique slot in one of 40 stratified shards."""
    return sort_by_shard(assign_shards(docs, N_SHARDS))


STAGES = [
    ("quality", select_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return final_stage(spark, docs, sf_dir)
