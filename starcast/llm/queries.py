"""Jobs that run the corpus operators on a directory of Parquet tables with production settings.

Vocabulary files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    ltrim,
    regexp_replace,
    sha2,
    size,
    substring_index,
    to_json,
    trim,
)

from starcast.llm.archive_reader import Archives, describe_pages
from starcast.llm.archive_writer import write_archives
from starcast.llm.byte_bpe import ByteBpe, encode_documents
from starcast.llm.embedding_dedup import find_embedding_groups
from starcast.llm.line_dedup import remove_repeated_lines
from starcast.llm.near_dedup import find_near_duplicate_groups
from starcast.llm.nearest_neighbors import nearest_neighbors
from starcast.llm.packing import pack_documents
from starcast.llm.substring_dedup import remove_repeated_passages
from starcast.llm.tokenizing import Encoder, tokenizer_file
from starcast.llm.toxicity import ToxicityModel, score_documents
from starcast.llm.toxicity_training import fit_model
from starcast.sources.scratch import new_scratch_path

NEIGHBORS = 5
QUERY_MODULUS = 50
HOLDOUT_MODULUS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packing_encoder(spark: SparkSession) -> Encoder:
    """Load the word-level BPE encoder for training sequences, with end-of-document token id 1."""
    return Encoder.from_file(spark, tokenizer_file("word_bpe_49k.json"), end_id=1)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_model(read_table(spark, data_dir, "documents"), labels)


def forest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_MODULUS == 0)
    return nearest_neighbors(embeddings, queries, NEIGHBORS)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = ByteBpe.from_file(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_documents(docs, vocabulary, with_decoded=True)
    # Use to_json to get comma-separated ids without casting each one to a string.
    ids_csv = substring_index(ltrim(to_json("ids"), lit("[")), "]", 1)
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, packing_encoder(spark), with_ids=False)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the 20% holdout set."""
    scored = score_documents(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links (cosine similarity >= 0.9), duplicate group and keep flag."""
    return find_embedding_groups(read_table(spark, data_dir, "embeddings"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return describe_pages(Archives(spark, archive_dir).records())


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and report each document's word counts and remaining-text digest."""
    docs = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .fillna({"text": ""})
    )
    # Skip single spaces, which are by far the most common whitespace and are already normalized.
    normalized = regexp_replace(
        "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized), 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
