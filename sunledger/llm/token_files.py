"""Read and write a tokenized corpus as Simple-8b files, sorted by ascending `doc_id`.

Documents are range-partitioned by id in a single shuffle. Each task tokenizes its partition and writes size-bounded
files. Once all tasks finish, Spark commits a manifest listing each file and its offset in the global token stream.

Files are little-endian. The header contains the magic bytes, the CRC-32 of the body, and the lengths of seven
arrays. The body stores these arrays in order: document ids, document offsets, block word offsets, block escape
offsets, words, rank table and escapes. The 64-bit arrays come first to keep them aligned.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sunledger.llm.arrays import to_binary_array, split_by_weight, lengths_to_offsets
from sunledger.llm.corpus import document_texts
from sunledger.llm.simple8b import EncodedIds
from sunledger.llm.tasks import Batches, map_batches, new_file, open_file, split_batches
from sunledger.llm.tokenizing import BATCH_BYTES, load_encoder
from sunledger.operators.ordering import OrderedGroups, agg_preceding
from sunledger.operators.sizes import shuffle_partitions
from sunledger.sources.folders import Folder
from sunledger.sources.workspace import stage, temporary_stages

_MAGIC = b"S8B1"
_ARRAY_TYPES = ("<i8", "<i8", "<i8", "<i8", "<u8", "<u4", "<u4")
_HEADER = struct.Struct(f"<4sI{len(_ARRAY_TYPES)}Q")
_MANIFEST = "manifest"
_DECODE_BATCH_SIZE = 1 << 19


class TokenFile(NamedTuple):
    """In-memory representation of a token file."""

    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    ids: EncodedIds

    def to_bytes(self) -> bytes:
        """Serialize to the on-disk format."""
        arrays = (self.doc_ids, self.doc_offsets, *self.ids)
        body = b"".join(
            np.ascontiguousarray(array, dtype)
            for array, dtype in zip(arrays, _ARRAY_TYPES, strict=True)
        )
        return _HEADER.pack(_MAGIC, zlib.crc32(body), *map(len, arrays)) + body

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Deserialize a token file. Raises `ValueError` if it is corrupt."""
        if len(content) < _HEADER.size or not content.startswith(_MAGIC):
            raise ValueError("not a token file")
        _, checksum, *lengths = _HEADER.unpack_from(content)
        if zlib.crc32(memoryview(content)[_HEADER.size :]) != checksum:
            raise ValueError("the token file does not match its checksum")
        arrays, offset = [], _HEADER.size
        for dtype, length in zip(_ARRAY_TYPES, lengths, strict=True):
            arrays.append(np.frombuffer(content, dtype, length, offset))
            offset += arrays[-1].nbytes
        return cls(*arrays[:2], EncodedIds(*arrays[2:]))


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int, file_ids: int = 1 << 23
) -> None:
    """Tokenize each document, append `end_id`, and write the token ids to a new folder.

    A file is closed once it reaches `file_ids` tokens. Documents are never split across files. Null or empty text
    produces only `end_id`, and empty input produces an empty manifest. See `corpus` for how null ids, duplicate
    ids and extra columns are handled.
    """
    folder_uri = Folder(docs.sparkSession, folder).address
    sorted_docs = (
        document_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    write = partial(
        _write_files,
        folder=folder_uri,
        vocabulary=vocabulary,
        end_id=end_id,
        file_ids=file_ids,
    )
    if Folder(docs.sparkSession, folder).names(_MANIFEST):
        raise FileExistsError(f"{folder} already holds token files")
    with temporary_stages():
        files = stage(
            map_batches(
                sorted_docs,
                write,
                "file string, first_doc_id long, n_documents long, n_tokens long",
            )
        )
        manifest = OrderedGroups.of(files, [], ["first_doc_id"]).running(
            start=agg_preceding("sum", "n_tokens")
        )
        manifest.rows.write.parquet(f"{folder_uri}/{_MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files into a DataFrame with one row per document.

    The columns are `doc_id`, `start` (the total token count of all preceding documents), `n_tokens` and `ids`
    (token ids packed as little-endian uint32).
    """
    folder_uri = Folder(spark, folder).address
    files = spark.read.parquet(f"{folder_uri}/{_MANIFEST}").repartition(
        shuffle_partitions(spark), "file"
    )
    read = partial(_read_files, folder=folder_uri)
    return map_batches(
        files, read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_files(
    batches: Batches, folder: str, vocabulary: str, end_id: int, file_ids: int
) -> Batches:
    for file_index, token_file in enumerate(
        _build_token_files(batches, vocabulary, end_id, file_ids)
    ):
        name = f"part-{TaskContext.get().partitionId():07}-{file_index:05}.s8b"
        with new_file(f"{folder}/{name}") as file:
            file.write(token_file.to_bytes())
        entry = {
            "file": name,
            "first_doc_id": token_file.doc_ids[0],
            "n_documents": len(token_file.doc_ids),
            "n_tokens": token_file.doc_offsets[-1],
        }
        yield pa.RecordBatch.from_pylist([entry])


def _build_token_files(
    batches: Batches, vocabulary: str, end_id: int, file_ids: int
) -> Iterator[TokenFile]:
    buffer = []

    def flush() -> TokenFile:
        doc_ids, lengths, ids = map(np.concatenate, zip(*buffer, strict=True))
        buffer.clear()
        return TokenFile(doc_ids, lengths_to_offsets(lengths), EncodedIds.of(ids))

    for batch in split_batches(batches, "text", min(BATCH_BYTES, file_ids)):
        ids, offsets = load_encoder(vocabulary).encode(batch["text"], end_id)
        buffer.append((np.array(batch["doc_id"]), np.diff(offsets), ids))
        if sum(len(buffered_ids) for *_, buffered_ids in buffer) >= file_ids:
            yield flush()
    if buffer:
        yield flush()


def _read_files(batches: Batches, folder: str) -> Batches:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{folder}/{entry['file']}") as file:
            token_file = TokenFile.from_bytes(file.read())
        for doc_slice in split_by_weight(
            np.diff(token_file.doc_offsets), _DECODE_BATCH_SIZE
        ):
            offsets = token_file.doc_offsets[doc_slice.start : doc_slice.stop + 1]
            columns = {
                "doc_id": token_file.doc_ids[doc_slice],
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    token_file.ids.decode(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
            yield pa.record_batch(columns)
