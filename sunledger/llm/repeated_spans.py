"""Exact substring deduplication: remove spans found in earlier documents, using longest previous factor arrays.

A corpus-wide suffix array does not fit on one machine, so it is built in independent partitions. A window is a
suffix truncated to the minimum repeat length. Its anchor (minimizer) is the smallest hash among its substrings of
about half that length, so equal windows have equal anchors. Adjacent windows usually share an anchor and are
shuffled together as one segment.

1. Documents are hash-partitioned into blocks of a few megabytes, and anchors into the same number of buckets.
2. Blocks report their anchors. Buckets respond with those found in multiple documents; only these can be in a repeat.
3. Blocks send the segments for those anchors. Each bucket sorts their suffixes and computes the longest previous
   factors, using the document id as the position. A window with a full-length factor repeats an earlier document.
4. Blocks remove the bytes covered by those windows.

Hashes are only used for partitioning; matching compares the actual bytes. A hot anchor is a skewed key that would
overload its bucket. Each block first deduplicates the windows of hot anchors locally, using the same algorithm, and
sends only the first occurrence of each distinct window, to a bucket chosen by hashing the whole window.

A message is one row holding everything one block sends to one bucket, or vice versa, as raw arrays.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.arrays import (
    to_binary_array,
    split_by_weight,
    flat_bytes,
    gather,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
    mix64,
    window_hashes,
    window_minima,
)
from sunledger.llm.corpus import document_texts
from sunledger.llm.suffixes import longest_previous_factors, suffix_array
from sunledger.llm.tasks import map_groups
from sunledger.operators.sizes import shuffle_partitions

_MIN_BLOCK_BYTES = 1 << 16
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 14
# Load is measured in units of this many windows. An anchor is hot if its load exceeds an eighth of a block's.
_LOAD_UNIT = 32
_HOT_SHARE = 8

# Dtypes of the arrays in messages. An anchor packs a bucket id in its high 32 bits and a tag in its low 32 bits.
_ARRAY_DTYPES = {
    "tags": np.uint32,
    "holders": np.uint8,
    "loads": np.uint32,
    "hot": np.bool_,
    "doc_ids": np.int64,
    "starts": np.uint32,
    "counts": np.uint32,
    "followers": np.uint32,
    "leaders": np.uint32,
}
_REPORT_FIELDS = ("tags", "holders", "loads")
_RESPONSE_FIELDS = ("tags", "hot")
_MATCH_FIELDS = ("starts", "counts", "followers", "leaders")
_SEGMENT_FIELDS = (*_MATCH_FIELDS, "tags", "doc_ids", "content")
_CLEANED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary"


def remove_repeated_spans(
    docs_df: DataFrame, min_bytes: int = 50, block_bytes: int = 1 << 23
) -> DataFrame:
    """Remove from each document every `min_bytes`-byte substring that also occurs in a document with a smaller id.

    Returns one row per document with `doc_id`, `n_bytes`, the maximal removed `spans` (start and length in UTF-8
    bytes) and the `kept` bytes. A removal may split a multi-byte character; `make_valid_utf8` repairs that.
    Matches are computed on the original input and never cross document boundaries. Repeats within a single
    document do not count.

    The first of several identical documents is kept intact. Null, empty and short texts have nothing removed, a
    very long text enlarges its block, and empty input yields no rows. See `corpus` for the handling of null ids,
    duplicate ids and extra columns.
    """
    if min_bytes < 8:
        raise ValueError("a repeat must have at least 8 bytes")
    texts_df = document_texts(docs_df)
    total_bytes = texts_df.select(F.sum(F.octet_length("text"))).first()[0] or 1
    num_partitions = min(
        shuffle_partitions(docs_df.sparkSession),
        -(-total_bytes // min(block_bytes, _MIN_BLOCK_BYTES)),
    )
    num_blocks = num_partitions * -(-total_bytes // (num_partitions * block_bytes))
    search = _RepeatedSpanSearch(
        min_bytes,
        num_blocks,
        hot_load=total_bytes // (num_blocks * _LOAD_UNIT * _HOT_SHARE),
    )

    def run_step(
        func: Callable[..., pa.Table], schema: str, *dfs: DataFrame
    ) -> DataFrame:
        repartitioned_dfs = (
            df.repartitionById(num_partitions, "receiver") for df in dfs
        )
        return map_groups(func, schema, "receiver", *repartitioned_dfs)

    # All three uses of `blocks_df` have the same plan, so Spark shuffles the texts only once.
    blocks_df = texts_df.selectExpr(
        f"int(pmod(xxhash64(doc_id), {num_blocks})) AS receiver", "doc_id", "text"
    )
    reports_df = run_step(
        search.report_anchors, _message_schema(_REPORT_FIELDS), blocks_df
    )
    responses_df = run_step(
        search.find_shared_anchors, _message_schema(_RESPONSE_FIELDS), reports_df
    )
    segments_df = run_step(
        search.send_segments, _message_schema(_SEGMENT_FIELDS), blocks_df, responses_df
    )
    matches_df = run_step(
        search.find_repeats, _message_schema(_MATCH_FIELDS), segments_df
    )
    return run_step(search.cut_repeats, _CLEANED_SCHEMA, blocks_df, matches_df)


class _Block(NamedTuple):
    """A block's documents, sorted by id and concatenated into one byte buffer."""

    number: int
    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> Self:
        docs = docs.sort_by("doc_id")
        return cls(
            docs["receiver"][0].as_py(),
            docs["doc_id"].to_numpy(),
            *flat_bytes(docs["text"]),
        )


class _Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor, each with a start offset and a window count."""

    anchors: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def pick(self, indexer: np.ndarray | slice) -> Self:
        return self._make(column[indexer] for column in self)

    def by_anchor(self) -> Self:
        return self.pick(np.lexsort((self.doc_ids, self.anchors)))


@dataclass(frozen=True)
class _RepeatedSpanSearch:
    """The five steps of the search, which alternate between running per block and per bucket."""

    window: int
    buckets: int
    hot_load: int

    def report_anchors(self, docs: pa.Table) -> pa.Table:
        """Per block: report each distinct anchor, whether it occurs in multiple documents, and its load."""
        block = _Block.of(docs)
        segments = self._segments(block)
        segments = segments.pick(np.argsort(segments.anchors))
        run_starts = run_offsets(segments.anchors)[:-1]
        is_shared = np.minimum.reduceat(
            segments.doc_ids, run_starts
        ) < np.maximum.reduceat(segments.doc_ids, run_starts)
        loads = np.add.reduceat(-(-segments.counts // _LOAD_UNIT), run_starts)
        anchors = segments.anchors[run_starts]
        return _build_messages(
            block.number,
            anchors >> 32,
            tags=anchors,
            holders=1 + is_shared,
            loads=loads,
        )

    def find_shared_anchors(self, reports: pa.Table) -> pa.Table:
        """Per bucket: return each block's anchors that occur in multiple documents, flagging the hot ones."""
        tags = _unpack_messages(reports, "tags")
        senders = _get_senders(reports, "tags")
        anchor_idx = np.unique(tags, return_inverse=True)[1]
        shared_idx = np.flatnonzero(
            (np.bincount(anchor_idx, _unpack_messages(reports, "holders")) > 1)[
                anchor_idx
            ]
        )
        is_hot = (
            np.bincount(anchor_idx, _unpack_messages(reports, "loads")) > self.hot_load
        )
        return _build_messages(
            reports["receiver"][0].as_py(),
            senders[shared_idx],
            tags=tags[shared_idx],
            hot=is_hot[anchor_idx[shared_idx]],
        )

    def send_segments(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Per block: emit the segments of shared anchors, plus a self-addressed message with the local matches."""
        block = _Block.of(docs)
        shared_anchors = _get_senders(responses, "tags") << 32 | _unpack_messages(
            responses, "tags"
        )
        is_hot = _unpack_messages(responses, "hot")
        segments = self._segments(block)
        leader_segments, local_matches = self._settle_hot(
            block, segments.pick(_is_in(segments.anchors, shared_anchors[is_hot]))
        )
        cold_segments = segments.pick(_is_in(segments.anchors, shared_anchors[~is_hot]))
        outgoing = _Segments(
            *map(np.concatenate, zip(cold_segments, *leader_segments, strict=True))
        ).by_anchor()

        anchors, doc_ids, starts, counts = outgoing
        messages = _build_messages(
            block.number,
            anchors >> 32,
            tags=anchors,
            doc_ids=doc_ids,
            starts=starts,
            counts=counts,
        )
        compressor = zstandard.ZstdCompressor(1)
        bucket_offsets = run_offsets(anchors >> 32)
        lengths = counts + self.window - 1
        payloads = to_binary_array(
            gather(block.data, starts, lengths),
            lengths_to_offsets(lengths)[bucket_offsets],
        )
        compressed = pa.array(
            [compressor.compress(payload.as_buffer()) for payload in payloads],
            pa.binary(),
        )
        return pa.concat_tables(
            [local_matches, messages.append_column("content", compressed)],
            promote_options="default",
        )

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """Per bucket: return each block's runs of windows that also occur in an earlier document."""
        local_matches = messages.filter(messages["content"].is_null()).select(
            ["receiver", "sender", *_MATCH_FIELDS]
        )
        bucket = messages["receiver"][0].as_py()
        messages = messages.filter(messages["content"].is_valid())
        decompressor = zstandard.ZstdDecompressor()
        data = np.frombuffer(
            b"".join(map(decompressor.decompress, messages["content"].to_pylist())),
            np.uint8,
        )
        counts = _unpack_messages(messages, "counts").astype(np.int64)
        segment_offsets = lengths_to_offsets(counts + self.window - 1)[:-1]

        repeat_mask = np.zeros(len(data), bool)
        segments = _Segments(
            _unpack_messages(messages, "tags"),
            _unpack_messages(messages, "doc_ids"),
            segment_offsets,
            counts,
        )
        for window_starts, _, _, is_repeat in self._in_suffix_order(data, segments):
            repeat_mask[window_starts] = is_repeat
        match_offsets, lengths = _mask_to_ranges(repeat_mask)
        segment_idx = np.searchsorted(segment_offsets, match_offsets, "right") - 1
        starts = _unpack_messages(messages, "starts")[segment_idx] + (
            match_offsets - segment_offsets[segment_idx]
        )
        matches = _build_messages(
            bucket,
            _get_senders(messages, "tags")[segment_idx],
            starts=starts,
            counts=lengths,
        )
        return pa.concat_tables([local_matches, matches], promote_options="default")

    def cut_repeats(self, docs: pa.Table, matches: pa.Table) -> pa.Table:
        """Per block: remove the bytes covered by repeated windows."""
        block = _Block.of(docs)
        repeat_mask = _ranges_to_mask(
            len(block.data),
            _unpack_messages(matches, "starts"),
            _unpack_messages(matches, "counts"),
        )
        repeat_mask[_unpack_messages(matches, "followers")] = repeat_mask[
            _unpack_messages(matches, "leaders")
        ]
        starts, counts = _mask_to_ranges(repeat_mask)
        ends = starts + counts + self.window - 1
        doc_idx = np.searchsorted(block.offsets, starts, "right")
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_idx[1:] > doc_idx[:-1])
        starts = starts[is_boundary[:-1]]
        doc_idx = doc_idx[is_boundary[:-1]] - 1
        lengths = ends[is_boundary[1:]] - starts

        span_offsets = np.searchsorted(starts, block.offsets)
        spans = pa.StructArray.from_arrays(
            [starts - block.offsets[doc_idx], lengths], ["start", "length"]
        )
        retained_bytes = block.data[~_ranges_to_mask(len(block.data), starts, lengths)]
        columns = {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "spans": pa.ListArray.from_arrays(
                pa.array(span_offsets, pa.int32()), spans
            ),
            "kept": to_binary_array(
                retained_bytes,
                block.offsets - lengths_to_offsets(lengths)[span_offsets],
            ),
        }
        return pa.table(columns)

    def _segments(self, block: _Block) -> _Segments:
        # Also split segments at each document start, and where a window would extend past the document's end.
        start_limits = np.maximum(
            block.offsets[1:] - self.window + 1, block.offsets[:-1]
        )
        boundary_mask = np.zeros(len(block.data) + 1, bool)
        boundary_mask[block.offsets] = boundary_mask[start_limits] = boundary_mask[
            ::_HASH_BATCH_SIZE
        ] = True
        ngram_size = self.window // 2
        num_windows = len(block.data) - self.window + 1
        starts = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for batch_start in range(0, num_windows, _HASH_BATCH_SIZE):
            ngram_hashes = window_hashes(
                block.data[
                    batch_start : batch_start + _HASH_BATCH_SIZE + self.window - 1
                ],
                ngram_size,
            )
            min_hashes = window_minima(ngram_hashes, self.window - ngram_size + 1)
            is_boundary = boundary_mask[batch_start : batch_start + len(min_hashes)]
            is_boundary[1:] |= min_hashes[1:] != min_hashes[:-1]
            boundary_idx = np.flatnonzero(is_boundary)
            starts.append(batch_start + boundary_idx)
            hashes.append(min_hashes[boundary_idx])
        starts = np.concatenate(starts)
        segments_per_doc = np.diff(np.searchsorted(starts, block.offsets))
        doc_ids = np.repeat(block.doc_ids, segments_per_doc)
        counts = np.diff(starts, append=num_windows)
        segments = _Segments(
            self._anchors(np.concatenate(hashes)), doc_ids, starts, counts
        )
        return segments.pick(starts < np.repeat(start_limits, segments_per_doc))

    def _anchors(self, hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) % (self.buckets << 32)).view(np.int64)

    def _in_suffix_order(
        self, data: np.ndarray, segments: _Segments
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Build the suffix array of the segments' windows, in batches that never split an anchor.

        Yields the windows' start offsets and document ids, whether each equals the previous window, and whether
        it repeats an earlier document. Equal windows are ordered by document id.
        """
        segments = segments.by_anchor()
        anchor_offsets = run_offsets(segments.anchors)
        for anchor_slice in split_by_weight(
            np.diff(lengths_to_offsets(segments.counts)[anchor_offsets]),
            _SORT_BATCH_SIZE,
        ):
            batch = segments.pick(
                slice(
                    anchor_offsets[anchor_slice.start],
                    anchor_offsets[anchor_slice.stop],
                )
            )
            window_starts = expand_ranges(batch.starts, batch.counts)
            order, lcp = suffix_array(data, window_starts, self.window)
            doc_ids = np.repeat(batch.doc_ids, batch.counts)[order]
            factors = longest_previous_factors(doc_ids, lcp, at_least=self.window)
            yield window_starts[order], doc_ids, lcp == self.window, factors > 0

    def _settle_hot(
        self, block: _Block, segments: _Segments
    ) -> tuple[list[_Segments], pa.Table]:
        """Deduplicate the windows of hot anchors within a block.

        Returns the first occurrence of each distinct window (its leader) as a single-window segment, and the
        matches for all other occurrences. A later occurrence in the leader's own document is a follower: it counts
        as a repeat only if its leader does.
        """
        repeat_mask = np.zeros(len(block.data), bool)
        leader_segments = []
        followers = [segments.starts[:0]]
        leaders = [segments.starts[:0]]
        for window_starts, doc_ids, equals_previous, is_repeat in self._in_suffix_order(
            block.data, segments
        ):
            repeat_mask[window_starts] = is_repeat
            leader_starts = window_starts[~equals_previous]
            is_follower = equals_previous & ~is_repeat
            followers.append(window_starts[is_follower])
            leaders.append(leader_starts[np.cumsum(~equals_previous)[is_follower] - 1])
            hashes = np.zeros(len(leader_starts), np.uint64)
            for offset in range(self.window):
                hashes = mix64(hashes + block.data[leader_starts + offset])
            leader_segments.append(
                _Segments(
                    self._anchors(hashes),
                    doc_ids[~equals_previous],
                    leader_starts,
                    np.ones_like(leader_starts),
                )
            )
        arrays = zip(
            _MATCH_FIELDS,
            (
                *_mask_to_ranges(repeat_mask),
                np.concatenate(followers),
                np.concatenate(leaders),
            ),
            strict=True,
        )
        block_id = pa.array([block.number], pa.int32())
        columns = {
            name: [values.astype(_ARRAY_DTYPES[name]).tobytes()]
            for name, values in arrays
        }
        return leader_segments, pa.table(
            {"receiver": block_id, "sender": block_id, **columns}
        )


def _message_schema(fields: tuple[str, ...]) -> str:
    return ", ".join(
        ["receiver int", "sender int", *(f"{name} binary" for name in fields)]
    )


def _build_messages(
    sender: int, receivers: np.ndarray, **arrays: np.ndarray
) -> pa.Table:
    """Group the array elements into one message row per receiver, preserving their order."""
    order = np.argsort(receivers, kind="stable")
    receiver_offsets = run_offsets(receivers[order])
    columns = {
        name: to_binary_array(
            values.astype(_ARRAY_DTYPES[name])[order], receiver_offsets
        )
        for name, values in arrays.items()
    }
    unique_receivers = receivers[order[receiver_offsets[:-1]]].astype(np.int32)
    return pa.table(
        {
            "receiver": unique_receivers,
            "sender": np.full_like(unique_receivers, sender),
            **columns,
        }
    )


def _unpack_messages(messages: pa.Table, field: str) -> np.ndarray:
    """Deserialize `field` from all messages into one concatenated array."""
    return flat_bytes(messages[field])[0].view(_ARRAY_DTYPES[field])


def _get_senders(messages: pa.Table, field: str) -> np.ndarray:
    """Return the sender of each element in the unpacked `field` array."""
    counts = (
        np.diff(flat_bytes(messages[field])[1])
        // np.dtype(_ARRAY_DTYPES[field]).itemsize
    )
    return np.repeat(messages["sender"].to_numpy().astype(np.int64), counts)


def _is_in(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(wanted)).to_numpy(zero_copy_only=False)


def _mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def _ranges_to_mask(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a mask that is true inside the given ranges, which must not overlap."""
    edges = np.sort(np.concatenate([[0], starts, starts + lengths, [size]]))
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))
