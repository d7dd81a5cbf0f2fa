"""Queries that run each operator with production settings over the full tables in a data directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from hireloom.llm import starter_labels
from hireloom.llm.chat_perspectives import rotate_perspectives, with_token_masks
from hireloom.llm.collocations import mine_collocations
from hireloom.llm.corpus import read_corpus_table
from hireloom.llm.decontamination import measure_contamination, build_temp_index
from hireloom.llm.jaccard_join import similarity_components
from hireloom.llm.retrieval_packing import pack_by_retrieval
from hireloom.llm.secret_scan import SecretForest, scan_secrets
from hireloom.llm.sharding import SlotTable, write_shards
from hireloom.llm.spelled_tokens import ByteLevelTokenizer, SentencePieceTokenizer
from hireloom.llm.substring_dedup import remove_repeated_passages
from hireloom.llm.token_alignment import alignment_digests, link_support
from hireloom.llm.token_files import read_token_files, write_token_files
from hireloom.llm.tokenization import Vocabulary
from hireloom.llm.toxicity import THRESHOLD, ToxicityModel
from hireloom.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, classify_urls
from hireloom.llm.voronoi_search import top_inner_products
from hireloom.runtime import create_scratch_folder, stage

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
SHARDS = tuple(f"shard-{shard_id:02d}" for shard_id in range(64))

# Independent DuckDB SQL reference implementations of five of the queries.
_SQL = resources.files(__package__) / "sql"
SIMILAR_DOCUMENTS_SQL = (_SQL / "similar_documents.sql").read_text("utf-8")
NEAREST_VECTORS_SQL = (_SQL / "nearest_vectors.sql").read_text("utf-8")
BENCHMARK_OVERLAP_SQL = (_SQL / "benchmark_overlap.sql").read_text("utf-8")
REPEATED_PASSAGES_SQL = (_SQL / "repeated_passages.sql").read_text("utf-8")
COLLOCATIONS_SQL = (_SQL / "collocations.sql").read_text("utf-8")


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the toxicity model."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with 3-word shingle Jaccard similarity >= 0.9."""
    return similarity_components(
        read_corpus_table(spark, data_dir, "documents"), 3, 0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = ToxicityModel.fit(docs, labels.filter(~held_out())).score(
        docs.select("doc_id", "text")
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, with components quantized to 1/256."""

    def quantize(component: Column) -> Column:
        return when(
            F.abs(component) < float("inf"), floor(256 * component.cast("double"))
        )

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_inner_products(queries, vectors, 5, skip_own_id=True)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using `URL_RULES`, falling back to the starter model."""
    model = UrlModel.fit(starter_labels.generate_labelled_urls(spark))
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), model, URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 64 shard folders and read them back with their slots and shards."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_shards(
        docs, "doc_id", SlotTable(SHARDS), create_scratch_folder(spark, "shards")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective as text, token ids and loss masks."""
    rendered = rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))
    return with_token_masks(
        rendered, Vocabulary("byte_bpe_50k.json", special_as_text=True)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate secrets, scored by the starter random forest, and its redacted text."""
    forest = SecretForest.fit(starter_labels.generate_labelled_findings(spark))
    docs = read_corpus_table(spark, data_dir, "documents")
    n_secrets = size(F.filter("findings", lambda finding: finding["is_secret"])).alias(
        "n_secrets"
    )
    return scan_secrets(docs, forest, path="source").select(
        "doc_id", n_secrets, "findings", "redacted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-grams of benchmark items, and summarize the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(build_temp_index(docs), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_by_retrieval(
        docs, Vocabulary("byte_bpe_50k.json"), end_id=1, search_terms=8
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    folder = create_scratch_folder(spark, "tokens")
    write_token_files(docs, folder, Vocabulary("word_bpe_49k.json"), end_id=2)
    stored = read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams duplicated from an earlier document, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words=13
    )
    single_spaced = trim(regexp_replace("text", r"\s{2,}+|[\t-\r]", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to four words that occur at least 30 times."""
    mined = mine_collocations(
        read_corpus_table(spark, data_dir, "documents"),
        max_words=4,
        min_count=30,
        top=2000,
    )
    short_names = {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    return mined.withColumn("rank", col("rank").cast("bigint")).withColumnsRenamed(
        short_names
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent its alignment links are."""
    tokenizers = ByteLevelTokenizer("byte_bpe_50k.json"), SentencePieceTokenizer(
        "piece_bpe_32k.model"
    )
    aligned = stage(
        alignment_digests(read_corpus_table(spark, data_dir, "documents"), *tokenizers)
    )
    return link_support(aligned).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


QUERIES = (
    similar_documents,
    toxicity_scores,
    nearest_vectors,
    url_verdicts,
    sharded_documents,
    chat_perspectives,
    secret_findings,
    benchmark_overlap,
    packed_sequences,
    token_file_round_trip,
    repeated_passages,
    collocations,
    aligned_tokens,
)
