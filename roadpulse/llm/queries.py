"""Jobs that run the corpus operators with production settings on the full tables in an input directory.

Each job returns a compact report, with checksums instead of text when the operator rewrites or moves the text.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
)

from roadpulse.llm.embedding_dedup import embedding_components
from roadpulse.llm.frames import materialise
from roadpulse.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from roadpulse.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from roadpulse.llm.merge_dropout import PieceModel, encode_pieces
from roadpulse.llm.neighbours import nearest_neighbours
from roadpulse.llm.packing import pack_documents
from roadpulse.llm.sharding import assign_shards, build_uniform_layout, shard_for_key
from roadpulse.llm.simhash import simhash_components
from roadpulse.llm.tokens import TokenEncoder
from roadpulse.llm.url_filter import apply_url_rules, create_rule_table
from roadpulse.sources.tables import DataDir, table_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1

# Fills exactly two regions. Adding a shard creates a third region, so rows move only to the new shard.
N_SHARDS = 16

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: $TOKENIZER_DIR). Executors never read it."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def document_shards(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each document's shard and slot, plus `grown_shard`, its shard after scaling out by one shard."""
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(_text_bytes()).cast("bigint") + 1).alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
    )
    sharded = assign_shards(
        materialise(digests),
        build_uniform_layout(N_SHARDS),
        tie_break=["text_crc32", "size"],
    )
    grown_shard = shard_for_key("doc_id", build_uniform_layout(N_SHARDS + 1)).alias(
        "grown_shard"
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each vector's links and connected component at a cosine similarity threshold of 0.95."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def deduplicated_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each document's total and dropped line counts, and the SHA-256 of its deduplicated text."""
    documents = read_table(spark, data_dir, "documents")
    deduped = apply_bitmaps(
        documents,
        build_keep_bitmaps(documents, min_length=20, min_documents=3),
        with_bitmap=True,
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2(_text_bytes(), 256).alias("kept_sha256")
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from language model training."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_on_training_split(documents: DataFrame) -> LanguageModel:
    return fit_language_model(documents.filter(~is_held_out()))


def document_languages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict each document's language and spans. Use the `held_out` rows to measure accuracy on unseen text."""
    documents = read_table(spark, data_dir, "documents")
    labelled = identify_languages(documents, fit_on_training_split(documents))
    return labelled.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def url_verdicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each page's verdict under `URL_RULES`. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def dropout_encodings(
    spark: SparkSession, data_dir: DataDir, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with 10% BPE dropout, and report whether the piece ids decode to the original text."""
    model = PieceModel(tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"), model, dropout=0.1
    )
    return encoded.select(
        "doc_id", array_size("ids").cast("bigint").alias("n_pieces"), "lossless", "ids"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: DataDir, query_every: int = 50
) -> DataFrame:
    """Find the five nearest neighbours, excluding itself, of each vector whose id is divisible by `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % query_every == 0), embeddings, k=5
    )


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its `ids` and their CRC-32."""
    pieces = pack_documents(
        documents, TokenEncoder(tokenizer_path(TOKENIZER_FILE, tokenizer_dir)), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: DataDir, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing in Hilbert curve order."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each document's hex SimHash of 4-word shingles, and its component at a maximum Hamming distance of 4."""
    components = simhash_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )
