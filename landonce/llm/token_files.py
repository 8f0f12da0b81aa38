"""Read and write a corpus as token id files that support random access to any token.

The corpus is stored as one global sequence of ids, sharded at document boundaries. A shard contains
the 8-byte magic `LOTOKEN1`, two sequences of directly addressable codes (the token ids and each
document's token count), and each document id as a validity byte and a little-endian 64-bit integer.

A Parquet manifest, written last, lists the shards and their offsets in the global sequence. Readers
only open files in the manifest, so orphaned files from a lost executor are never read.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landonce.cluster import files
from landonce.cluster.scratch import materialize, materialize_to_folder
from landonce.llm.addressable_codes import CodedSequence, encode
from landonce.llm.batches import (
    to_list_array,
    map_arrow_partitions,
    counts_to_offsets,
    slice_text_batches,
)
from landonce.llm.task_files import create_file, create_output_folder, open_file
from landonce.llm.tokenizing import TextEncoder, broadcast_tokenizer, get_worker_encoder
from landonce.operators.running import with_preceding_aggregates
from landonce.settings import MAX_BLOCKS

_MAGIC = b"LOTOKEN1"
_DOC_ID_DTYPE = np.dtype([("present", "?"), ("value", "<i8")])
_SHARDS_SCHEMA = "file string, n_docs long, n_tokens long, n_bytes long"
_MANIFEST_SCHEMA = f"{_SHARDS_SCHEMA}, start long"
_TOKENS_PER_READ = 2**18


class TokenShard:
    """A reader for one shard. `ids[n]` and `ids[a:b]` read only the bytes of the requested tokens.

    Document `d` of the shard covers the token range [`offsets()[d]`, `offsets()[d + 1]`).
    """

    def __init__(self, file: pa.NativeFile):
        if file.read_at(len(_MAGIC), 0) != _MAGIC:
            raise ValueError("not a token shard")
        self._file = file
        self.ids = CodedSequence(file.read_at, len(_MAGIC))
        self._lengths = CodedSequence(file.read_at, self.ids.end)
        if (
            file.size()
            != self._lengths.end + len(self._lengths) * _DOC_ID_DTYPE.itemsize
        ):
            raise ValueError(
                "the token shard does not have the size that its header states"
            )

    def offsets(self) -> np.ndarray:
        """Return each document's start offset, followed by the end offset of the last document."""
        return counts_to_offsets(self._lengths[:])

    def doc_ids(self) -> pa.Array:
        """Return the id of each document."""
        buffer = self._file.read_at(
            len(self._lengths) * _DOC_ID_DTYPE.itemsize, self._lengths.end
        )
        entries = np.frombuffer(buffer, _DOC_ID_DTYPE)
        return pa.array(entries["value"].copy(), mask=~entries["present"])


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**22,
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and write the token ids to a new folder.

    Documents are sorted by `doc_id`, nulls last. Duplicate rows are kept, and an empty or null text
    is written as just `end_id`. `tokenizer_file` is a local `tokenizers` definition. A shard is
    flushed soon after it reaches `shard_tokens` ids, and each task buffers one shard in memory.

    Returns the manifest: `file`, `n_docs`, `n_tokens`, `n_bytes` and `start` of each shard.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    folder = create_output_folder(spark, folder)
    # The last key avoids skew by spreading identical rows, whose order is irrelevant, across tasks.
    sort_keys = [F.asc_nulls_last("doc_id"), "content", "origin"]
    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("long"),
            "text",
            F.xxhash64("text").alias("content"),
            F.spark_partition_id().alias("origin"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    write_partition = partial(_write_shards, folder, tokenizer, end_id, shard_tokens)
    shards = materialize(
        map_arrow_partitions(sorted_docs, write_partition, _SHARDS_SCHEMA)
    )
    manifest = with_preceding_aggregates(
        shards, [], ["file"], start=("sum", F.col("n_tokens"))
    )
    return materialize_to_folder(manifest.fillna({"start": 0}), f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with its `doc_id`, token `ids` and global token offset `start`."""
    return map_token_files(spark, folder, lambda ids: [ids], "ids array<int>")


def map_token_files(
    spark: SparkSession,
    folder: str,
    work: Callable[[pa.ListArray], Sequence],
    schema: str,
) -> DataFrame:
    """Like `read_token_files`, but replace the ids with the columns that `work` computes from them.

    `work` runs in the task that reads the shard, which avoids transferring the ids to the JVM.
    """
    manifest = _read_manifest(spark, folder).select("file", "start")
    num_partitions = min(manifest.count(), MAX_BLOCKS) or 1
    read_partition = partial(_read_shards, files.qualify_path(spark, folder), work)
    return map_arrow_partitions(
        manifest.repartition(num_partitions),
        read_partition,
        f"doc_id long, start long, {schema}",
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> np.ndarray:
    """Read the token ids in [`start`, `stop`) of the global sequence, such as one training sample."""
    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    chunks = [np.empty(0, np.uint32)]
    for shard in sorted(_read_manifest(spark, folder).filter(overlaps).collect()):
        with open_file(f"{files.qualify_path(spark, folder)}/{shard.file}") as file:
            chunks.append(
                TokenShard(file).ids[max(start - shard.start, 0) : stop - shard.start]
            )
    return np.concatenate(chunks)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        files.escape_glob(f"{folder}/manifest")
    )


def _write_shards(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    task_context = TaskContext.get()
    encoder = get_worker_encoder(tokenizer)
    for shard_index, (content, *counts) in enumerate(
        _build_shards(encoder, end_id, shard_tokens, batches)
    ):
        # File names sort in sequence order and are unique to each task attempt.
        file_name = f"tokens-{task_context.partitionId():08d}-{shard_index:06d}-{task_context.taskAttemptId()}.dac"
        with create_file(f"{folder}/{file_name}") as stream:
            stream.write(content)
        yield [[value] for value in (file_name, *counts, len(content))]


def _build_shards(
    encoder: TextEncoder,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bytes, int, int]]:
    """Yield each shard's serialized content, document count and token count."""
    chunks, buffered_tokens = [], 0
    for batch in slice_text_batches(batches):
        ids, counts = encoder.encode(batch["text"])
        ids = ids.astype(
            np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
        )
        doc_ids = np.empty(len(batch), _DOC_ID_DTYPE)
        doc_ids["present"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        doc_ids["value"] = batch["doc_id"].fill_null(0).to_numpy()
        chunks.append((np.insert(ids, np.cumsum(counts), end_id), counts + 1, doc_ids))
        buffered_tokens += len(ids) + len(counts)
        if buffered_tokens >= shard_tokens:
            yield _flush_shard(chunks)
            buffered_tokens = 0
    if chunks:
        yield _flush_shard(chunks)


def _flush_shard(chunks: list[tuple]) -> tuple[bytes, int, int]:
    """Serialize a shard, clearing `chunks` before encoding so the ids are held in memory only once."""
    ids, lengths, doc_ids = map(np.concatenate, zip(*chunks))
    chunks.clear()
    content = b"".join([_MAGIC, encode(ids), encode(lengths), doc_ids.tobytes()])
    return content, len(lengths), len(ids)


def _read_shards(
    folder: str, work: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{folder}/{manifest_row['file']}") as file:
            shard = TokenShard(file)
            offsets, doc_ids = shard.offsets(), shard.doc_ids()
            start_doc = 0
            while start_doc < len(doc_ids):
                end_doc = np.searchsorted(
                    offsets[:-1], offsets[start_doc] + _TOKENS_PER_READ
                )
                bounds = offsets[start_doc : end_doc + 1]
                ids = to_list_array(
                    shard.ids[bounds[0] : bounds[-1]].view(np.int32), np.diff(bounds)
                )
                yield doc_ids[start_doc:end_doc], manifest_row["start"] + bounds[
                    :-1
                ], *work(ids)
                start_doc = end_doc
