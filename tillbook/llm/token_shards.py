"""Read and write token ids as binary shards of compressed byte or bit planes.

A shard stores the token ids of consecutive documents in fixed-size blocks. Each block is transposed
into planes (byte k, or bit k, of every id) and each plane is compressed as one Zstandard frame. For
a small vocabulary the high planes are all zero and compress to almost nothing. The frames are
followed by the block index (``offsets``: the frame boundaries of each block) and the document index
(``doc_ids``, ``has_id``, ``lengths``), which allow random access to any range of ids.

``<folder>/manifest`` is a Parquet table listing each shard and its global token offset.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.storage import append_arrays, create_file, open_file, read_arrays
from tillbook.llm.tasks import chunks, map_batches
from tillbook.llm.text import utf8
from tillbook.llm.tokenizing import ID_TYPE, shared_encoder
from tillbook.operators.ordered import RunningSum, ordered_groups
from tillbook.session import get_shuffle_partitions
from tillbook.sources import files
from tillbook.sources.scratch import materialize

# Batch sizes for encoding (bytes of text) and reading (token ids).
_ENCODED_BYTES = 2**21
_IDS_PER_READ = 2**20


@dataclass(frozen=True)
class ShardLayout:
    """Shard settings: ids per block, bits per plane (1 or 8) and the rollover threshold in ids."""

    block_ids: int = 2**16
    plane_bits: int = 8
    shard_ids: int = 2**27

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or min(self.block_ids, self.shard_ids) < 1:
            raise ValueError(
                "planes hold 1 or 8 bits, and blocks and shards at least one id"
            )


def write_token_shards(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    layout: ShardLayout = ShardLayout(),
    order_by: Column | None = None,
) -> None:
    """Tokenize documents and write them as shards, sorted by ``order_by`` and then ``doc_id``.

    Each text is encoded without truncation and followed by ``eos_token_id``, so a null or empty
    text produces only that token. Rows are not deduplicated. Ties on ``doc_id`` are broken by a
    hash of the text, and null ids sort last. Empty input produces an empty manifest, and other
    columns are ignored. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs_df.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token shards")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_bytes = np.array([eos_token_id], ID_TYPE).tobytes()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        partition_id = TaskContext.get().partitionId()
        encoded_docs = (
            (doc_id, ids + eos_bytes)
            for batch in batches
            for chunk in chunks(batch["text"], _ENCODED_BYTES)
            for doc_id, ids in zip(
                batch["doc_id"][chunk].to_pylist(),
                encoder.encode(batch["text"][chunk].to_pylist()),
            )
        )
        for shard_index, first_doc in enumerate(encoded_docs):
            file_name = (
                f"shards/{partition_id:06d}-{shard_index:04d}-{uuid4().hex}.planes"
            )
            stats = _write_shard(
                f"{folder}/{file_name}", chain([first_doc], encoded_docs), layout
            )
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_id, "file": file_name, **stats}]
            )
        pa.default_memory_pool().release_unused()

    extra_sort_cols = {} if order_by is None else {"place": order_by.alias("place")}
    sort_keys = [*extra_sort_cols, F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = (
        docs_df.select(
            F.col("doc_id").cast("long"),
            utf8().alias("text"),
            *extra_sort_cols.values(),
        )
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = "part long, file string, n_documents long, n_tokens long"
    shards_df = materialize(map_batches(sorted_df, write_partition, schema))
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    offsets_df = (
        ordered_groups(shards_df, None, ["part", "file"])
        .add(end=RunningSum("n_tokens"))
        .rows
    )
    offsets_df.select("file", start, "n_documents", "n_tokens").write.parquet(
        f"{folder}/manifest"
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id, start, n_tokens, ids`` (little-endian uint32)."""
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as file:
                yield from TokenShard(file).documents(entry["start"])

    manifest_df = spark.read.parquet(f"{folder}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    return map_batches(
        manifest_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenShard:
    """Random-access reader for an open shard. Works without Spark, so training jobs can use it."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._index = read_arrays(file)
        self._block_ids, self._plane_bits = self._index["layout"].tolist()
        self._bounds = np.concatenate([[0], np.cumsum(self._index["lengths"])])
        self._decompress = zstandard.ZstdDecompressor().decompress

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, decoding only the blocks that contain them."""
        first_block, offset = divmod(start, self._block_ids)
        blocks = [
            self._block(index)
            for index in range(first_block, -(-end // self._block_ids))
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *blocks])[
            offset : offset + end - start
        ]

    def documents(self, shard_start: int) -> Iterator[pa.RecordBatch]:
        doc_ids = pa.array(self._index["doc_ids"].copy(), mask=~self._index["has_id"])
        batch_starts = np.flatnonzero(
            np.diff(self._bounds[:-1] // _IDS_PER_READ, prepend=-1)
        )
        for start, end in pairwise([*batch_starts, len(doc_ids)]):
            bounds = self._bounds[start : end + 1]
            ids_per_doc = np.split(
                self.ids(bounds[0], bounds[-1]), bounds[1:-1] - bounds[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": shard_start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": [ids.tobytes() for ids in ids_per_doc],
                }
            )

    def _block(self, block_index: int) -> np.ndarray:
        count = min(self._block_ids, len(self) - block_index * self._block_ids)
        planes = [
            np.frombuffer(
                self._decompress(self._file.read_at(end - start, start)), np.uint8
            )
            for start, end in pairwise(self._index["offsets"][block_index].tolist())
        ]
        return planes_to_ids(planes, self._plane_bits, count)


def ids_to_planes(ids: bytes, plane_bits: int) -> np.ndarray:
    """Transpose a block of ids into one row per byte or bit position, least significant first."""
    planes = np.frombuffer(ids, np.uint8).reshape(-1, ID_TYPE.itemsize).T.copy()
    if plane_bits == 1:
        return np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    return planes


def planes_to_ids(planes: list[np.ndarray], plane_bits: int, count: int) -> np.ndarray:
    if plane_bits == 1:
        bits = np.unpackbits(np.stack(planes), axis=1, count=count)
        planes = list(np.packbits(bits, axis=0, bitorder="little"))
    return np.stack(planes, axis=1).view(ID_TYPE).ravel()


def _write_shard(
    uri: str, documents: Iterable[tuple[int | None, bytes]], layout: ShardLayout
) -> dict[str, int]:
    """Stream documents into a shard until it is full, keeping one document in memory at a time."""
    doc_ids, lengths = [], []

    def iter_blocks() -> Iterator[bytes]:
        buffer = bytearray()
        n_tokens = 0
        block_bytes = layout.block_ids * ID_TYPE.itemsize
        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            lengths.append(len(ids) // ID_TYPE.itemsize)
            buffer += ids
            while len(buffer) >= block_bytes:
                yield buffer[:block_bytes]
                del buffer[:block_bytes]
            if (n_tokens := n_tokens + lengths[-1]) >= layout.shard_ids:
                break
        if buffer:
            yield buffer

    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    with create_file(uri) as file:
        offsets = []
        for block in iter_blocks():
            frames = [
                compress(plane.tobytes())
                for plane in ids_to_planes(block, layout.plane_bits)
            ]
            offsets.append(np.cumsum([file.tell(), *map(len, frames)]))
            file.write(b"".join(frames))
        index = {
            "layout": np.array([layout.block_ids, layout.plane_bits]),
            "offsets": np.array(offsets),
            "doc_ids": np.array([doc_id or 0 for doc_id in doc_ids]),
            "has_id": np.array([doc_id is not None for doc_id in doc_ids]),
            "lengths": np.array(lengths),
        }
        append_arrays(file, index)
    return {"n_documents": len(lengths), "n_tokens": sum(lengths)}
