"""Named queries that apply each corpus operator to a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from barwright.llm import (
    bpe,
    language_id,
    language_model,
    licenses,
    packing,
    quality,
    sharding,
    simhash,
)
from barwright.llm.embedding_dedup import group_vectors
from barwright.llm.tables import read_corpus_table
from barwright.llm.texts import text_bytes
from barwright.llm.top_k import find_top_k


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold, out of `n_folds` deterministic folds."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def inner_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the top five other vectors by inner product, quantised to steps of 1/256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_top_k(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5, scale=256)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability under a trigram model trained on six sevenths of the corpus."""
    return language_model.score_texts(
        read_corpus_table(spark, data_dir, "documents"), _in_fold(2, 7), order=3
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and label with a model trained on four fifths of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, 5)
    scored = quality.rate(
        docs, quality.Ranker.from_labels(docs, labels.filter(~held_out)), pass_mark=0.3
    )
    predicted = col("kept").cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "strength"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards with equal row counts, stratified by source, and include a text checksum."""
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes()).cast("long") + 16).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(manifest, n_shards=40)
    sharded = sharded.withColumns(
        {"law": lit("rows"), "grown_shard": lit(None).cast("int")}
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "source"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language from its text, markup and URL. The text model is trained on `documents`."""
    model = language_id.TextModel.fit(read_corpus_table(spark, data_dir, "documents"))
    evidence = language_id.extract_page_evidence(
        read_corpus_table(spark, data_dir, "pages")
    )
    return language_id.identify_languages(evidence, model).withColumnRenamed(
        "doc_id", "page_id"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document pieces to positions in 2,048-word sequences, keeping duplicates in separate sequences."""
    doc_sizes = packing.measure_words(read_corpus_table(spark, data_dir, "documents"))
    return packing.pack_documents(doc_sizes, capacity=2048, per_source=4)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license notices in each document, with their word spans."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's BPE token count, and checksums of its token ids and decoded text."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    tokens = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), path, with_decoded=True
    )
    return tokens.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors using a cosine similarity threshold of 0.95."""
    return group_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over 4-word shingles, and group near duplicates within Hamming distance 4."""
    groups = simhash.group_texts(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
