"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS OUTPUT

Each stage consumes the full output of the previous one. Outputs are written to Parquet and read
back, so losing an executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import build_session
from tallyhouse.llm import fertility, line_dedup, mixing, near_dedup, packing
from tallyhouse.llm.queries import read_table, standard_mix
from tallyhouse.sources.scratch import new_scratch_path, scratch_scope, write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents and per-language tokenizer fertility outliers."""
    return fertility.filter_accepted_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first of all nearly equal lines, and drop the documents left without words."""
    deduped_df = line_dedup.remove_lines(docs, line_dedup.find_repeated_lines(docs))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn("n_chars", length)
    return deduped_df.filter(F.col("text").rlike(r"\S"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, 80% similarity)."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard mix, emitting zero, one or two copies of each."""
    return mixing.repeat_documents(docs, standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into segments that pack into 1,024-token sequences."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the padded sequences")
    arguments = parser.parse_args()
    pieces = run(build_session(), arguments.corpus)
    packing.assemble_sequences(pieces).write.parquet(arguments.output)
