"""Exact substring deduplication using fixed-size anchor blocks.

Each text is split into aligned blocks (anchors) of half the window size, so every window contains
a complete anchor. A duplicate window therefore contains an anchor that also occurs elsewhere, at
any alignment.

1. Probe: look up every rolling block hash among the anchors.
2. Extend: find duplicates among the windows surrounding the hits.
3. Cut: merge the duplicate windows into maximal spans and remove them.

Hits are extended by grouping rather than pairwise comparison. Documents are hash-partitioned into
shards, and a shard emits each lookup key at most twice, so even a passage shared by a third of the
corpus causes no task skew. Keys are shuffled as packed arrays, one row per shard and bucket: about
four bytes per word in step 1.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    least,
    length,
    lit,
    sequence,
)

from scorebook.llm.arrays import (
    WordSpans,
    ahead,
    chunk_texts,
    combine_hashes,
    places,
    rolling_hashes,
)
from scorebook.llm.columns import bucket, digest, utf8
from scorebook.operators.joins import lookup_join
from scorebook.runtime import scratch
from scorebook.runtime.session import SHUFFLE_PARTITIONS

_KEY_LOOKUP_SCHEMA = "shard long, bucket long, anchors boolean, keys binary"
_SHARDS_PER_BUCKET = 2
_ROW_OVERHEAD_BYTES = 32
_ROWS_PER_ARRAY = 1 << 16


def remove_repeated_passages(
    documents: DataFrame,
    window: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Returns one row per input row: the id, ``n_words``, ``n_removed``, ``repeats`` (the maximal
    removed spans as zero-based word offsets, end exclusive) and ``kept_text`` (the remaining words,
    joined by single spaces). All occurrences are removed, including repeats within one document,
    and matching is always done against the original input.

    A null text has no words, and nothing is removed from a text shorter than the window. Duplicate
    rows count as repeated text. Ids, including nulls, are passed through. Other columns are
    ignored, and empty input produces empty output. Windows are compared by a 64-bit hash within a
    bucket of a few million keys, assigned by a second hash, so the false positive rate is below
    one in 10^12.
    """
    if window < 1:
        raise ValueError("the window must hold at least one word")
    texts = documents.select(id_column, utf8(text_column)).toDF("id", "text")
    texts, total_bytes = _collapse_skewed_duplicates(texts, shard_bytes)
    min_shards = int(documents.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    num_shards = max(math.ceil(total_bytes / shard_bytes), min_shards)
    num_buckets = math.ceil(num_shards / _SHARDS_PER_BUCKET)

    def probe_blocks(rows: pa.Table) -> pa.Table:
        return _Shard(rows, window, num_buckets).probe()

    def extend_hits(rows: pa.Table, hits: pa.Table) -> pa.Table:
        return _Shard(rows, window, num_buckets).extend(
            _unpack_keys(hits["keys"], np.uint32)
        )

    def remove_matches(rows: pa.Table, matches: pa.Table) -> pa.Table:
        return _Shard(rows, window, num_buckets).cut(
            _unpack_keys(matches["keys"], np.uint64)
        )

    # All three steps reuse this single shuffle of the texts.
    sharded = texts.withColumn("shard", bucket(num_shards, "id", "text")).groupBy(
        "shard"
    )
    hits = _find_duplicate_keys(
        sharded.applyInArrow(probe_blocks, _KEY_LOOKUP_SCHEMA),
        np.uint32,
        among_anchors=True,
    )
    matches = _find_duplicate_keys(
        sharded.cogroup(hits).applyInArrow(extend_hits, _KEY_LOOKUP_SCHEMA), np.uint64
    )
    result = sharded.cogroup(matches).applyInArrow(
        remove_matches,
        f"id {texts.dtypes[0][1]}, n_words long, n_removed long,"
        " repeats array<struct<start: long, end: long>>, kept_text binary, rows long",
    )
    result = _expand_duplicates(
        result.withColumn("kept_text", col("kept_text").cast("string"))
    )
    return result.withColumnRenamed("id", id_column)


def _collapse_skewed_duplicates(
    texts: DataFrame, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return the texts with a ``rows`` multiplicity column, and the input size in bytes.

    Identical rows hash to the same shard. If they would exceed the shard size, they are collapsed
    into two rows, which is enough for all their windows to still be detected as duplicates.
    """
    keyed = texts.withColumn("key", digest("id", "text"))
    key_stats = keyed.groupBy("key").agg(
        count("*").alias("rows"),
        F.sum(length("text") + _ROW_OVERHEAD_BYTES).alias("bytes"),
    )
    is_skewed = (col("rows") > 2) & (col("bytes") > shard_bytes)
    total_bytes, num_skewed_keys = key_stats.agg(
        F.sum("bytes"), count_if(is_skewed)
    ).first()
    one = lit(1).cast("long")
    if not num_skewed_keys:
        return texts.withColumn("rows", one), total_bytes or 0
    joined = lookup_join(
        keyed,
        scratch.written_table(key_stats.filter(is_skewed).drop("bytes"), "floods"),
    )
    collapsed = joined.filter("rows IS NOT NULL").distinct()
    collapsed = collapsed.withColumn("rows", explode(array(one, col("rows") - 1)))
    return (
        joined.filter("rows IS NULL")
        .withColumn("rows", one)
        .union(collapsed)
        .drop("key"),
        total_bytes,
    )


def _expand_duplicates(results: DataFrame) -> DataFrame:
    """Replicate each result ``rows`` times, exploding in two steps to limit array sizes."""
    remaining_counts = explode(sequence("rows", lit(1), lit(-_ROWS_PER_ARRAY)))
    copy_indices = explode(sequence(lit(1), least("rows", lit(_ROWS_PER_ARRAY))))
    return (
        results.withColumn("rows", remaining_counts)
        .withColumn("rows", copy_indices)
        .drop("rows")
    )


def _find_duplicate_keys(
    lookups: DataFrame, key_type: type, among_anchors: bool = False
) -> GroupedData:
    """Return each shard's lookup keys that occur more than once globally, grouped by shard."""

    def find_bucket_duplicates(bucket_lookups: pa.Table) -> pa.Table:
        probes = bucket_lookups.filter(pc.invert(bucket_lookups["anchors"]))
        keys = np.sort(_unpack_keys(probes["keys"], key_type))
        duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
        if among_anchors:
            anchors = _unpack_keys(
                bucket_lookups["keys"].filter(bucket_lookups["anchors"]), key_type
            )
            duplicate_keys = _intersect_sorted(np.sort(anchors), duplicate_keys)
        packed_matches = [
            _intersect_sorted(
                np.frombuffer(shard_keys.as_py(), key_type), duplicate_keys
            ).tobytes()
            for shard_keys in probes["keys"]
        ]
        return pa.table(
            {"shard": probes["shard"], "keys": pa.array(packed_matches, pa.binary())}
        )

    matches = lookups.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, "shard long, keys binary"
    )
    return matches.filter("length(keys) > 0").groupBy("shard")


class _Shard:
    """The documents of one shard, flattened into a single word sequence."""

    def __init__(self, rows: pa.Table, window: int, num_buckets: int) -> None:
        self.rows = rows
        self.window = window
        self.buckets = num_buckets
        self.block = (window + 1) // 2
        counts, hashes = [], []
        for words in map(WordSpans, chunk_texts(rows["text"])):
            counts.append(words.counts)
            hashes.append(rolling_hashes(words.hashes(), self.block))
        self.counts = np.concatenate(counts)
        self.blocks = np.concatenate(hashes)
        self.place = places(self.counts)
        self.words_left = np.repeat(self.counts, self.counts) - self.place

    def probe(self) -> pa.Table:
        """Emit lookup keys for the anchors and all rolling blocks.

        32-bit hashes are enough here: a false positive only costs a check of the nearby windows.
        """
        is_full_block = self.words_left >= self.block
        is_anchor = is_full_block & (self.place % self.block == 0)
        return pa.concat_tables(
            self._ask(blocks.astype(np.uint32), blocks, anchors)
            for blocks, anchors in (
                (self.blocks[is_anchor], True),
                (self.blocks[is_full_block], False),
            )
        )

    def extend(self, hit_keys: np.ndarray) -> pa.Table:
        is_hit = _is_in(self.blocks.astype(np.uint32), hit_keys)
        max_offset = self.window - self.block
        is_candidate = ahead(_dilate_mask(is_hit, max_offset + 1), max_offset) & (
            self.words_left >= self.window
        )
        first = self.blocks[is_candidate]
        last = ahead(self.blocks, max_offset)[is_candidate]
        return self._ask(
            combine_hashes(first, last), combine_hashes(last, first), anchors=False
        )

    def cut(self, matched_keys: np.ndarray) -> pa.Table:
        # A window is keyed by its first and last blocks, which together cover all its words.
        window_hashes = combine_hashes(
            self.blocks, ahead(self.blocks, self.window - self.block)
        )
        is_duplicate = _is_in(window_hashes, matched_keys) & (
            self.words_left >= self.window
        )
        removal_masks = np.split(
            _dilate_mask(is_duplicate, self.window), np.cumsum(self.counts)[:-1]
        )
        spans, kept_texts = [], []
        for text, is_removed in zip(self.rows["text"], removal_masks):
            boundaries = np.flatnonzero(
                np.diff(is_removed, prepend=False, append=False)
            ).tolist()
            spans.append(list(zip(boundaries[::2], boundaries[1::2])))
            kept_texts.append(
                b" ".join(
                    itertools.compress(text.as_py().split(), (~is_removed).tobytes())
                )
            )
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return pa.table(
            {
                "id": self.rows["id"],
                "n_words": self.counts,
                "n_removed": pa.array(map(np.count_nonzero, removal_masks), pa.int64()),
                "repeats": pa.array(spans, pa.list_(span_type)),
                "kept_text": pa.array(kept_texts, pa.binary()),
                "rows": self.rows["rows"],
            }
        )

    def _ask(
        self, keys: np.ndarray, partition_hashes: np.ndarray, anchors: bool
    ) -> pa.Table:
        """Pack the sorted keys into one lookup row per bucket.

        At most two copies of each key are kept, which is enough to detect duplicates.
        """
        bucket_ids = (partition_hashes >> 32) * self.buckets >> 32
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        bucket_sizes = np.bincount(bucket_ids.view(np.int64))
        nonempty_buckets = np.flatnonzero(bucket_sizes)
        packed = []
        for bucket_keys in np.split(
            keys[order], np.cumsum(bucket_sizes[nonempty_buckets])
        )[:-1]:
            bucket_keys.sort()
            packed.append(
                bucket_keys[:2].tobytes()
                + bucket_keys[2:][bucket_keys[2:] != bucket_keys[:-2]].tobytes()
            )
        return pa.table(
            {
                "shard": np.full(len(nonempty_buckets), self.rows["shard"][0].as_py()),
                "bucket": nonempty_buckets,
                "anchors": np.full(len(nonempty_buckets), anchors),
                "keys": pa.array(packed, pa.binary()),
            }
        )


def _unpack_keys(packed: pa.ChunkedArray, key_type: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), key_type)


def _intersect_sorted(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Return the distinct values present in both sorted arrays."""
    if len(other_keys) == 0:
        return other_keys
    matches = keys[
        other_keys.take(np.searchsorted(other_keys, keys), mode="clip") == keys
    ]
    return np.concatenate([matches[:1], matches[1:][matches[1:] != matches[:-1]]])


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(keys), pa.array(value_set)).to_numpy(zero_copy_only=False)


def _dilate_mask(mask: np.ndarray, width: int) -> np.ndarray:
    """Extend each True value forward to cover ``width`` positions, including its own."""
    mask, covered = mask.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        mask[step:] |= mask[:-step]
        covered += step
    return mask
