"""Build packed training sequences from raw documents: filter by quality and language, deduplicate, and pack.

Each stage takes the previous stage's output and the data directory used to train its model.
The filters return their input's rows and columns unchanged, extra columns included, and an empty input stays empty.
"""

from pyspark.sql import DataFrame, SparkSession

from barwright.llm import language_id, packing, quality, simhash
from barwright.llm.tables import read_corpus_table, materialize_with_shuffle_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words and the lowest-ranked ones, as many as a ranker fit on labels estimates are bad."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality.filter_by_quality(
        docs, quality.Ranker.from_labels(training_docs, labels)
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language or contain no letters. `lang` and `source` may be null."""
    return language_id.filter_by_language(
        docs, language_id.TextModel.fit(read_corpus_table(spark, sf_dir, "documents"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, and only one copy of identical rows."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_distance=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including empty ones, into 2,048-word sequences with at most four chunks per source."""
    return packing.pack_documents(
        packing.measure_words(docs), capacity=2048, per_source=4
    )


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared scratch space."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir))
    return docs
