"""Write a corpus as compressed token id files in document order, and read it back with random access.

A file is a sequence of *blocks*. Each block holds complete documents and is compressed by ``range_coder`` with a
fresh model, so it can be decoded independently and corruption affects only that block. All numbers are little-endian:

    header      magic bytes, bits per id, document count, payload size in bytes, CRC-32 of the ids as 32-bit integers
    documents   per document: id, whether the id is non-null, token count
    payload     range-coded token ids
    trailer     CRC-32 of all the above

The Parquet table ``index`` in the same folder lists every block. It is written last and marks the output as complete.
Tasks read and write the files directly through Arrow file systems, keeping one block in memory at a time.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from recordferry.llm.arrays import bytes_to_texts, lengths_to_offsets, split_batches
from recordferry.llm.documents import valid_text
from recordferry.llm.parcels import save_and_clean_shuffle
from recordferry.llm.range_coder import decode_ids, encode_ids
from recordferry.llm.tokenizing import TokenizerFile
from recordferry.operators.frames import create_local_dataframe, get_parallelism
from recordferry.sources.files import new_file, create_folder, open_file, qualify_path

MAGIC = b"TKCM"
HEADER, TRAILER = "<4sBIQI", "<I"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

IDS_PER_BLOCK = 2**21
# Bytes of text per tokenization batch. Larger batches have a higher share of duplicate words.
TEXT_BATCH_BYTES = 2**24
BLOCKS_PER_TASK = 16

INDEX_COLUMNS = [
    "offset",
    "length",
    "start",
    "n_tokens",
    "n_documents",
    "first_doc_id",
    "last_doc_id",
]
WRITE_RESULT_SCHEMA = pa.schema(
    {"file": pa.string()} | dict.fromkeys(INDEX_COLUMNS, pa.int64())
)


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails checksum validation."""


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<i4", copy=False))


def pack_block(documents: np.ndarray, ids: np.ndarray, id_bits: int) -> bytes:
    """Serialize ``DOCUMENT_DTYPE`` records and their concatenated token ids into a block."""
    payload = encode_ids(ids, id_bits)
    header = struct.pack(
        HEADER, MAGIC, id_bits, len(documents), len(payload), _checksum(ids)
    )
    content = header + documents.tobytes() + payload
    return content + struct.pack(TRAILER, zlib.crc32(content))


def unpack_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a block from ``pack_block``, verifying the stored bytes before decoding and the token ids after."""
    content = block[: -struct.calcsize(TRAILER)]
    if not (
        content.startswith(MAGIC)
        and block.endswith(struct.pack(TRAILER, zlib.crc32(content)))
    ):
        raise CorruptBlockError("its bytes do not match their checksum")
    _, id_bits, num_documents, payload_size, checksum = struct.unpack_from(
        HEADER, content
    )
    documents = np.frombuffer(
        content, DOCUMENT_DTYPE, num_documents, struct.calcsize(HEADER)
    )
    ids = decode_ids(
        content[len(content) - payload_size :],
        int(documents["n_tokens"].sum()),
        id_bits,
    )
    if _checksum(ids) != checksum:
        raise CorruptBlockError("its decoded ids do not match their checksum")
    return documents, ids


def _rebatch(
    batches: Iterable[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], pa.Array],
    target_size: int,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, flushing each once it reaches ``target_size``. A row counts as its size plus one."""
    buffer, remaining = [], target_size
    for batch in batches:
        offsets = lengths_to_offsets(get_row_sizes(batch).to_numpy() + 1)
        start = 0
        while (stop := int(np.searchsorted(offsets, offsets[start] + remaining))) < len(
            offsets
        ):
            full_batch = pa.concat_batches([*buffer, batch[start:stop]])
            buffer = []
            remaining = target_size
            start = stop
            yield full_batch
        buffer.append(batch[start:])
        remaining -= offsets[-1] - offsets[start]
    if remaining < target_size:
        yield pa.concat_batches(buffer)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: TokenizerFile
) -> Iterator[pa.RecordBatch]:
    encode = tokenizer.encoder()
    for batch in _rebatch(
        split_batches(batches),
        lambda batch: pc.binary_length(batch["text"]),
        TEXT_BATCH_BYTES,
    ):
        row_offset = 0
        for id_lists in encode(batch["text"]):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(row_offset, len(id_lists)),
                    "ids": id_lists,
                }
            )
            row_offset += len(id_lists)


def _write(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: TokenizerFile,
    end_id: int,
    block_ids: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"tokens-{TaskContext.get().partitionId():07d}.bin"
    index_entries = []
    token_offset = 0
    id_bits = max(tokenizer.largest_id, end_id, 1).bit_length()
    tokenized_batches = _tokenize_batches(chain([first_batch], batches), tokenizer)
    with new_file(f"{folder}/{file_name}") as file:
        for batch in _rebatch(
            tokenized_batches, lambda batch: batch["ids"].value_lengths(), block_ids
        ):
            doc_ids, lengths = batch["doc_id"], batch["ids"].value_lengths().to_numpy()
            ids = np.insert(
                batch["ids"].flatten().to_numpy(), np.cumsum(lengths), end_id
            )
            documents = np.rec.fromarrays(
                [doc_ids.fill_null(0), doc_ids.is_valid(), lengths + 1], DOCUMENT_DTYPE
            )
            block, doc_id_bounds = (
                pack_block(documents, ids, id_bits),
                pc.min_max(doc_ids).as_py().values(),
            )
            index_entries.append(
                (
                    file_name,
                    file.tell(),
                    len(block),
                    token_offset,
                    len(ids),
                    len(batch),
                    *doc_id_bounds,
                )
            )
            file.write(block)
            token_offset += len(ids)
    pa.default_memory_pool().release_unused()
    yield pa.record_batch(list(zip(*index_entries)), WRITE_RESULT_SCHEMA)


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer: str = "",
    block_ids: int = IDS_PER_BLOCK,
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, to a new folder in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a ``TokenizerFile``. A block is flushed at the first document boundary where it
    holds at least ``block_ids`` tokens. Returns the folder's block index; see ``read_block_index``.

    Null or empty text produces only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Texts are never
    truncated. Rows with a null id come first. Rows with the same id are all written, ordered by a hash of
    their text, and may span files. Other columns are ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    tokenizer_file = TokenizerFile(tokenizer)
    folder = create_folder(spark, folder)
    texts = docs.select(F.col("doc_id").cast("bigint"), valid_text().alias("text"))
    keyed_df = texts.withColumns(
        {"text_key": F.xxhash64("text"), "source": F.spark_partition_id()}
    )
    sorted_df = keyed_df.repartitionByRange(
        "doc_id", "text_key", "source"
    ).sortWithinPartitions("doc_id", "text_key")
    write_partition = partial(
        _write,
        folder=folder,
        tokenizer=tokenizer_file,
        end_id=end_id,
        block_ids=block_ids,
    )
    blocks = save_and_clean_shuffle(
        sorted_df.select("doc_id", "text").mapInArrow(
            write_partition, from_arrow_schema(WRITE_RESULT_SCHEMA)
        )
    )

    # Safe to collect: there is at most one file per shuffle partition.
    token_counts = sorted(
        blocks.groupBy("file").agg(F.sum("n_tokens").alias("ids")).collect()
    )
    file_starts = zip(
        [row.file for row in token_counts],
        accumulate((row.ids for row in token_counts), initial=0),
    )
    blocks_with_offsets = blocks.join(
        F.broadcast(
            create_local_dataframe(spark, file_starts, "file string, before bigint")
        ),
        "file",
    )
    index = blocks_with_offsets.withColumn(
        "start", F.col("start") + F.col("before")
    ).select("file", *INDEX_COLUMNS)
    index.write.parquet(f"{folder}/index")
    return read_block_index(spark, folder)


def read_block_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each block's ``file``, byte range, global token range and document range. Filter it to read a subset."""
    index = spark.read.schema(from_arrow_schema(WRITE_RESULT_SCHEMA)).parquet(
        f"{folder}/index"
    )
    return index.withColumn(
        "file", F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "file")
    )


def _read_blocks(
    batches: Iterator[pa.RecordBatch], packed: bool
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(entry["file"]) as file:
            block = file.read_at(entry["length"], entry["offset"])
        try:
            documents, ids = unpack_block(block)
        except CorruptBlockError as error:
            raise CorruptBlockError(
                f"The block at {entry['offset']} of {entry['file']} is damaged: {error}"
            ) from None
        offsets = lengths_to_offsets(documents["n_tokens"])
        if packed:
            token_ids = bytes_to_texts(
                ids.astype("<i4", copy=False).view(np.uint8), 4 * offsets
            ).cast(pa.binary())
        else:
            token_ids = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        columns = {
            "doc_id": doc_ids,
            "start": entry["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
        }
        yield pa.record_batch(columns | {"token_ids": token_ids})


def read_token_files(index: DataFrame, packed: bool = False) -> DataFrame:
    """Read the documents in the indexed blocks: ``doc_id``, global token offset ``start``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, if ``packed``, a binary value of little-endian 32-bit integers. A corrupt block fails
    the job with its file and offset; filter it out of the index to read the remaining blocks.
    """
    num_partitions = max(
        get_parallelism(index.sparkSession), index.count() // BLOCKS_PER_TASK
    )
    entries = index.select("file", "offset", "length", "start").repartitionByRange(
        num_partitions, "start"
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return entries.mapInArrow(partial(_read_blocks, packed=packed), schema)
