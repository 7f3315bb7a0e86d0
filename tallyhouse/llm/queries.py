"""Predefined corpus queries. Each takes ``(spark, folder)`` and reads ``<table>.parquet`` files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm import (
    attention,
    attribution,
    fertility,
    language_model,
    line_dedup,
    maxscore,
    mixing,
    near_dedup,
    packing,
)
from tallyhouse.llm.columns import word_count

# Weights are assigned round-robin to sources sorted by code point, nulls last.
SOURCE_WEIGHTS = [3, 1, 2]
# A paragraph is a line plus its trailing newlines. The lead sentence is counted separately.
DOCUMENT_SECTIONS = {"paragraph": r"[^\n]+\n*", "lead": r"\A[^\n]*?[.!?]\s"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fertility_evaluations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, tokenizer metrics and whether it passes the filters."""
    evaluations = fertility.evaluate_documents(
        read_table(spark, folder, "documents")
    ).drop("row_key")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return _move_columns_first(
        evaluations, "doc_id", *count_columns, "base_failed", "kept"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantised inner product."""
    vectors = maxscore.quantise(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding"
    )
    neighbours = maxscore.top_k(
        vectors, vectors.filter("id % 50 = 0"), 5, skip_own_row=True
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a trigram model on 6/7 of the corpus and return each document's log10 probability."""
    documents = read_table(spark, folder, "documents")
    scores = language_model.score_corpus(documents, trains=~_is_in_fold(2, of=7)).scores
    scores = scores.withColumn("held_out", ~F.col("trained")).drop("trained")
    return _move_columns_first(
        scores.withColumnRenamed("unigram_score", "base_score"), "doc_id", "held_out"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and count the lines removed from each document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    duplicate_lines = line_dedup.find_repeated_lines(documents)
    return line_dedup.remove_lines(
        documents, duplicate_lines, count_column="n_removed_lines"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 2/3 of the labels and predict each document's probability of being high quality."""
    documents = read_table(spark, folder, "documents")
    is_held_out = _is_in_fold(1, of=3)
    model = attention.train_attention_model(
        documents, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores = attention.score_documents(documents, model)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "attention"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    documents = read_table(spark, folder, "documents")
    return near_dedup.cluster_near_duplicates(
        documents, shingle_words=3, threshold=0.85
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment's position and checksum."""
    segments = packing.pack_documents(read_table(spark, folder, "documents"))
    with_checksums = segments.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return _move_columns_first(with_checksums, "doc_id", "start", "length", "ids_crc32")


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens attributed to each document's lead sentence and paragraphs."""
    documents = read_table(spark, folder, "documents")
    return attribution.count_section_tokens(documents, DOCUMENT_SECTIONS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    mix = standard_mix(read_table(spark, folder, "documents")).drop("row_key")
    return _move_columns_first(mix, "doc_id", "size", "source_size", "target", "taken")


def standard_mix(documents: DataFrame) -> DataFrame:
    """Allocate a 1.5-epoch word budget to sources by weight, using each document at most twice."""
    document_sizes = mixing.measure_documents(documents, word_count("text"))
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(SOURCE_WEIGHTS)[source_index % len(SOURCE_WEIGHTS)]
    sources = mixing.compute_source_sizes(document_sizes).withColumn("weight", weight)
    return mixing.fit_to_targets(
        document_sizes, mixing.allocate_budget(sources, epochs=1.5, max_epochs=2)
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(
        *columns, *(column for column in df.columns if column not in columns)
    )
