"""Detect and remove near-duplicate documents using fast similarity sketches of word shingles."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import extract_doc_id, key_and_text, row_key
from tallyhouse.llm.similarity import cluster_by_similarity
from tallyhouse.llm.sketching import Banding, word_shingles
from tallyhouse.llm.tables import materialize_with_cleanup
from tallyhouse.llm.verification import Similarity

# Misses one pair in two million at similarity 0.8, and one in seven billion at 0.85.
DOCUMENT_BANDING = Banding(bands=48, rows=6)


def cluster_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = DOCUMENT_BANDING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Each document is ASCII-lowercased and represented as a set of shingles of ``shingle_words``
    words; a shorter text is one shingle. Documents are linked if their Jaccard similarity meets the
    threshold. ``component_id`` is the smallest id in the connected component, and that document is
    kept.

    A null or blank text has no shingles and no links. Every row is compared on its own full text
    and returned, even with a duplicate id; null ids sort last. Other columns are ignored, and empty
    input produces no rows.
    """
    similarity = Similarity(partial(word_shingles, width=shingle_words), threshold)
    keyed_texts = documents.select(*key_and_text(id_column, text_column))

    def assign_clusters() -> DataFrame:
        clusters = cluster_by_similarity(keyed_texts, similarity, banding)
        return clusters.sizes.join(
            clusters.duplicates.distinct(), "key", "left"
        ).select(
            extract_doc_id(F.col("key")).alias("doc_id"),
            F.col("size").alias("n_shingles"),
            extract_doc_id(F.coalesce("root", "key")).alias("component_id"),
            F.isnull("root").alias("kept"),
        )

    return materialize_with_cleanup(documents.sparkSession, assign_clusters)


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = DOCUMENT_BANDING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents kept by :func:`cluster_near_duplicates`, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    similarity = Similarity(partial(word_shingles, width=shingle_words), threshold)
    keyed_texts = documents.select(*key_and_text(id_column, text_column))
    duplicates = materialize_with_cleanup(
        documents.sparkSession,
        lambda: cluster_by_similarity(keyed_texts, similarity, banding).duplicates,
    )
    key = row_key(F.col(id_column), F.col(text_column))
    rows = documents.select(
        key.alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return rows.join(duplicates, "key", "left_anti").select("row.*")
