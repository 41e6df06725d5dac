"""Exact set membership, within a known universe of keys, as a cascade of Bloom filters.

The construction is from Larisch et al., "CRLite" (2017). Level 0 encodes the member keys, level 1
the non-members that pass level 0, level 2 the members that pass level 1, and so on until a level
has no false positives. Building and probing use only DataFrame functions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    expr,
    forall,
    from_json,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
)

from scorebook.llm.columns import bucket
from scorebook.runtime import scratch

MAX_BYTES = 32 << 20

_LATER_LEVELS_SIZE_FACTOR = 1.25


class CascadeTooLarge(ValueError):
    """Raised when the levels so far would need ``excess`` times the allowed size in bytes."""

    def __init__(self, required_bytes: int, max_bytes: int) -> None:
        super().__init__(f"the cascade needs more than {max_bytes} bytes")
        self.excess = required_bytes / max_bytes


@dataclass(frozen=True)
class KeyPartition:
    """One of ``parts`` equal hash partitions of the key space. Covers all keys by default."""

    part: int = 0
    parts: int = 1

    def holds(self, key: Column) -> Column:
        if self.parts == 1:
            return key.isNotNull()
        return key.isNotNull() & (bucket(self.parts, key) == self.part)

    def split(self, num_splits: int) -> list[KeyPartition]:
        parts = self.parts * num_splits
        return [
            KeyPartition(part, parts) for part in range(self.part, parts, self.parts)
        ]


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level. Hashes are salted by level number so false positives differ per level."""

    number: int
    hashes: int
    words: Sequence[int]

    def passes(self, key: Column) -> Column:
        words = from_json(lit(json.dumps(self.words)), "array<long>")
        return forall(
            _bit_positions(key, self.number, self.hashes, len(self.words)),
            lambda bit: getbit(words[shiftright(bit, 6)], bit % 64) == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: Sequence[BloomFilter]
    share: KeyPartition

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        *,
        bits_per_key: float = 10,
        max_bytes: int = MAX_BYTES,
        share: KeyPartition = KeyPartition(),
    ) -> BloomCascade:
        """Build a cascade that encodes which keys of ``universe`` are in ``members``.

        Both inputs must have a single column of the same type. Nulls and duplicates are ignored,
        and members outside the universe take no space. Size grows linearly with the members and
        only logarithmically with the universe. It is checked against ``max_bytes`` before each
        level is collected, since the cascade is embedded in the query plan. Keys outside the
        ``share`` partition are treated as non-members.
        """
        flagged = members.toDF("key").selectExpr("key", "1 AS flag")
        flagged = flagged.union(universe.toDF("key").selectExpr("key", "2 AS flag"))
        flagged = flagged.filter(share.holds(col("key")))
        levels: list[BloomFilter] = []
        with scratch.workspace(members.sparkSession, "cascade") as workspace:
            keys = flagged.groupBy("key").agg(bit_or("flag").alias("flags"))
            keys = workspace.table(keys.filter("flags > 1"), "keys")
            included, excluded = keys.filter("flags = 3"), keys.filter("flags = 2")
            num_included, num_excluded = included.count(), excluded.count()
            while num_included:
                # When excluded keys dominate, extra bits keep the next level smaller than this one.
                bits = (
                    bits_per_key
                    + math.log(max(num_excluded / num_included, 1)) / math.log(2) ** 2
                )
                num_words = math.ceil(bits * num_included / 64)
                required_bytes = 8 * (
                    num_words + sum(len(level.words) for level in levels)
                )
                if required_bytes > max_bytes:
                    raise CascadeTooLarge(required_bytes, max_bytes)
                levels.append(
                    _encode(
                        included, len(levels), math.ceil(bits * math.log(2)), num_words
                    )
                )
                false_positives = workspace.table(
                    excluded.filter(levels[-1].passes(col("key"))), "mistaken"
                )
                included, excluded = false_positives, included
                num_included, num_excluded = false_positives.count(), num_included
        return cls(levels, share)

    @classmethod
    def build_shares(
        cls, members: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
    ) -> Iterator[BloomCascade]:
        """Lazily build one cascade per key partition, splitting until each fits ``max_bytes``.

        Each member in the universe belongs to exactly one cascade. Yields a single cascade if all
        members fit.
        """
        if max_bytes < 8:
            raise ValueError("a cascade needs room for one 8-byte word")
        pending = [KeyPartition()]
        while pending:
            partition = pending.pop()
            try:
                cascade = cls.build(
                    members, universe, max_bytes=max_bytes, share=partition
                )
            except CascadeTooLarge as exc:
                pending += partition.split(
                    math.ceil(_LATER_LEVELS_SIZE_FACTOR * exc.excess)
                )
            else:
                yield cascade

    def contains(self, key: Column) -> Column:
        """Test membership. The result is false for null and undefined outside the universe."""
        is_member = when(~self.share.holds(key), False)
        for level in self.levels:
            is_member = is_member.when(~level.passes(key), level.number % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def _encode(
    keys: DataFrame, level: int, num_hashes: int, num_words: int
) -> BloomFilter:
    words_by_index = dict(
        keys.select(
            explode(_bit_positions(col("key"), level, num_hashes, num_words)).alias(
                "bit"
            )
        )
        .groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))"))
        .collect()
    )
    return BloomFilter(
        level, num_hashes, [words_by_index.get(i, 0) for i in range(num_words)]
    )


def _bit_positions(key: Column, level: int, num_hashes: int, num_words: int) -> Column:
    return transform(
        sequence(lit(1), lit(num_hashes)),
        lambda salt: pmod(xxhash64(lit(level), salt, key), lit(64 * num_words)).cast(
            "int"
        ),
    )
