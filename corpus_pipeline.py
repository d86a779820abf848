"""Build shuffled training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one. Handling of nulls, duplicate rows and extra columns is
documented by the operator that the stage calls; all stages preserve extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.corpus import load
from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.jaccard_join import drop_near_duplicates
from tillstream.llm.mixing import mix_sources
from tillstream.llm.quality_rules import drop_rejected
from tillstream.llm.sharding import assign_shards
from tillstream.llm.shingles import SimilarityConfig
from tillstream.plans.scratch import new_run_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return drop_rejected(docs, host="source")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with source weights cycling through 3, 1 and 2, using each document at most twice."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and `slot` using a deterministic shuffle."""
    return assign_shards(docs, shards=16)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output as Parquet to a new shared directory."""
    docs = load(spark, sf_dir)
    run_dir = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(str(run_dir / name))
        docs = spark.read.schema(stage_df.schema).parquet((run_dir / name).pattern)
    return docs
