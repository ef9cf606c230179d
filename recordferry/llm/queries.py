"""Queries that run the corpus operators with default settings on the tables in a data directory.

When an operator returns full texts, token ids or files, the query reports their sizes and digests instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.llm import (
    bpe,
    chat,
    filter_audit,
    jaccard,
    language,
    lexical,
    lines,
    sharding,
    suffixes,
    tiling,
    token_files,
    topk,
    warc,
)
from recordferry.llm.vocabulary import Vocabulary
from recordferry.workspace import scratch_path

SHARDS = 8
QUERY_STRIDE = 100
FOLDS, HELD_OUT_FOLD = 4, 2
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _array_size(col_name: str) -> Column:
    return F.size(col_name).cast("bigint")


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 bytes or more, keeping each in its first document, and report what was removed."""
    n_bytes = F.length(_text_bytes()).cast("bigint")
    return suffixes.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jump_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after resharding to nine."""
    size = F.length(_text_bytes()).cast("bigint") + 1
    checksum = F.crc32(_text_bytes())
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    new_shard = sharding.shard_id("doc_id", SHARDS + 1).alias("grown_shard")
    sharded = sharding.assign_shards(docs, "doc_id", SHARDS)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        new_shard,
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    clustered = jaccard.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return clustered.select("doc_id", "n_shingles", "component_id")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests of their turns and of the text in their loss spans.

    Hashing needs the full input in one row, so unlike formatting this holds a whole conversation in memory.
    """
    turns = chat.parse_turns(F.col("text"))
    serialized = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = chat.extract_loss_text(F.col("text"), F.col("loss_spans"))
    part_struct = F.struct(
        "part", F.array_join(serialized, "").alias("turns"), loss_text.alias("loss")
    )
    conversations = formatted.withColumn("turns", turns).groupBy(
        "conv_id", "is_valid", "first_fault"
    )
    aggregated = conversations.agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(part_struct)).alias("parts"),
    )
    return aggregated.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(F.array_join("parts.loss", "")).cast("bigint").alias("loss_chars"),
        F.sha2(F.array_join("parts.loss", ""), 256).alias("loss_sha256"),
        "formatted_chars",
        "is_valid",
        "first_fault",
    )


def threshold_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, return the top ten other vectors by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return topk.top_k(vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from the documents, keeping the first occurrence."""
    cleaned = lines.remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        _array_size("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of four folds out of training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with BPE, and report token counts and digests."""
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), Vocabulary.load()
    ).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in matches of five words or more."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = tiling.flag_contaminated(docs, benchmark)
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "tiles"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and read every record back through the offset index."""
    scratch_dir = scratch_path(spark, "archives")
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{scratch_dir}/whole"
    )
    normalised = warc.normalise_archives(archives, f"{scratch_dir}/members")
    if corrupt := normalised.filter("damage IS NOT NULL").first():
        raise OSError(
            f"{corrupt.source} was damaged after it was written: {corrupt.damage}"
        )
    records = warc.resolve_revisits(
        warc.read_archives(warc.read_index(spark, f"{scratch_dir}/members"))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def signature_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty highest-scoring documents for each benchmark item."""
    return lexical.rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back compressed token files, reporting each document's offset, token count and checksum."""
    scratch_dir = scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), scratch_dir, EOS_TOKEN_ID
    )
    tokenized_docs = token_files.read_token_files(
        token_files.read_block_index(spark, scratch_dir), packed=True
    )
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what each of the five standard filters removes at each step of every ordering."""
    return filter_audit.audit_filters(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
