"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages but the last
return input rows unmodified, including any extra columns. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from storemetrics.llm.decontamination import drop_contaminated
from storemetrics.llm.language_id import drop_unidentified, train_text_model
from storemetrics.llm.mixing import apply_mix
from storemetrics.llm.queries import SHARDS, training_mix
from storemetrics.llm.sharding import shuffle_into_shards, write_shards
from storemetrics.llm.simhash import drop_near_duplicates
from storemetrics.llm.tables import BENCHMARK, DOCUMENTS
from storemetrics.scratch import new_scratch_path, temporary_tables
from storemetrics.session import build_session
from storemetrics.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that can't be confidently classified as one of the corpus's declared languages.

    Null and empty texts are dropped. A missing or incorrect `lang` alone does not drop a document, and duplicate
    rows are either all kept or all dropped.
    """
    return drop_unidentified(docs, train_text_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate cluster to one row with the lowest id. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Null texts and uncontaminated duplicates are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source, including null, matches its target weight.

    Upsampled documents keep their id. Texts without words are dropped.
    """
    return apply_mix(docs, training_mix(docs))


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (`shard`, `slot`) to every row, including duplicates and nulls, overwriting those columns."""
    return shuffle_into_shards(docs, SHARDS, key=["doc_id", "text"])


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("sharding", shuffle_and_shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, checkpointing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with temporary_tables(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder's documents into shuffled training shards."
    )
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir", help="a new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session(), options.corpus_dir), options.output_dir)
