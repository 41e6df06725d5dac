"""Weighted source mixing, with copy counts rounded by pivotal sampling.

At a sampling rate of 1.3, each document in a source is included once, and again with probability
0.3. These extra copies are not sampled independently. Pairs of documents randomly exchange
probability mass, weighted by size, until one is decided (Deville and Tillé, "Unequal Probability
Sampling Without Replacement Through a Splitting Method", 1998). Each step preserves the expected
word count, so each source ends within half a document of its target. Only DataFrame functions are
used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from scorebook.llm.columns import bucket, word_count
from scorebook.llm.partitioning import left_join_nested
from scorebook.operators.frames import union_all
from scorebook.operators.joins import lookup_join
from scorebook.operators.running import with_row_number
from scorebook.runtime import scratch
from scorebook.runtime.session import SHUFFLE_PARTITIONS

_HASH_RANGE = 2**53
_MAX_ARRAY_LENGTH = 1 << 16


def assign_cyclic_weights(
    documents: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = documents.select(col(source_column).alias("source")).distinct()
    ranked = with_row_number(sources, [], [asc_nulls_last("source")], "rank")
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", get(lit(list(weights)), weight_index).alias("weight")
    )


@dataclass(frozen=True)
class Mix:
    """The input ``rows`` and materialised sampling ``decisions`` (total copies per ``key``)."""

    rows: DataFrame
    id_column: str
    key: Column
    decisions: DataFrame

    def plan(self) -> DataFrame:
        """Return each input row's id, size, source_size, target, taken (words), copies, source."""
        return _distribute_copies(_explode_decisions(self.decisions)).select(
            col("key.id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            (col("size") * col("copies")).alias("taken"),
            "copies",
            col("source.name").alias("source"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents with all their columns, one row per copy."""
        joined = left_join_nested(
            self.rows, self.key, self.decisions.select("key", "rows", "copies")
        )
        numbered = joined.withColumn("turn", lit(1))
        has_remainder = col("copies") % col("rows") > 0
        if not self.decisions.filter(has_remainder).isEmpty():
            duplicates = joined.filter(has_remainder).withColumn(
                "arrival", monotonically_increasing_id()
            )
            duplicates = scratch.written_table(duplicates, "repeats")
            numbered_duplicates = with_row_number(
                duplicates, ["key"], ["arrival"], "turn"
            ).drop("arrival")
            numbered = numbered.filter(~has_remainder).unionByName(numbered_duplicates)
        exploded_copies = explode(array_repeat(lit(0), "copies"))
        return (
            _distribute_copies(numbered).select("row", exploded_copies).select("row.*")
        )


def sample_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 0,
    fan_in: int = 128,
) -> Mix:
    """Sample a copy count for each document so that each source approximates its target size.

    A document's size is its word count, or 0 for null text. A budget of ``share`` times the total
    word count is allocated by ``weights``, a table of source and weight. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed by weight.

    Null is treated as a regular source, and sources without a positive weight are not sampled.
    Copy counts for documents with no words are rounded down. Rows with the same id, source and text
    are all counted and split their copies evenly, with the remainder going to the earliest rows.
    Ids may be null, other columns have no effect, and empty input produces empty output. The plan
    depends on ``seed`` and ``fan_in``, the reduction tree's branching factor, but not on row order
    or partitioning, because ties in size are broken by id.
    """
    key = struct(
        col(id_column).alias("id"),
        _null_safe_join_key(source_column).alias("source"),
        xxhash64(text_column).alias("text"),
    )
    document_sizes = documents.select(
        key.alias("key"), word_count(text_column).alias("size")
    )
    with scratch.workspace(documents.sparkSession, "mix") as workspace:
        units = document_sizes.groupBy("key", "size").agg(count("*").alias("rows"))
        units = workspace.table(units.withColumn("source", col("key.source")), "units")
        sources = workspace.table(_compute_source_stats(units, weights), "sources")
        words_per_weight = _solve_water_filling(sources, share, max_copies)
        target = least(
            words_per_weight * col("weight"), col("source_size") * float(max_copies)
        )
        rate = coalesce(try_divide(target, "source_size"), lit(0.0))
        sources = sources.withColumns({"target": target, "rate": rate})
        copy_counts = _round_copies(units, sources, workspace, seed, fan_in)
        decisions = lookup_join(
            copy_counts, sources.select("source", "source_size", "target")
        )
        return Mix(documents, id_column, key, scratch.written_table(decisions, "mix"))


def _explode_decisions(decisions: DataFrame) -> DataFrame:
    """Explode each decision into one row per ``turn``, a row number from 1 to ``rows``.

    Hot keys are split across tasks to avoid skew.
    """
    num_partitions = int(decisions.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    chunk_starts = sequence(lit(1 + _MAX_ARRAY_LENGTH), "rows", lit(_MAX_ARRAY_LENGTH))
    hot_keys = decisions.filter(col("rows") > _MAX_ARRAY_LENGTH)
    extra_chunks = hot_keys.withColumn("turn", explode(chunk_starts)).repartition(
        num_partitions, "key", "turn"
    )
    row_numbers = sequence("turn", least("rows", col("turn") + _MAX_ARRAY_LENGTH - 1))
    return (
        decisions.withColumn("turn", lit(1))
        .union(extra_chunks)
        .withColumn("turn", explode(row_numbers))
    )


def _distribute_copies(df: DataFrame) -> DataFrame:
    """Split each key's ``copies`` evenly over its ``rows``, assigning the remainder by ``turn``."""
    return df.withColumn(
        "copies", expr("int(copies div rows) + int(turn <= copies % rows)")
    )


def _null_safe_join_key(source_column: str) -> Column:
    """Wrap the source in a struct so that null sources match in an equi-join."""
    return struct(col(source_column).alias("name"))


def _compute_source_stats(units: DataFrame, weights: DataFrame) -> DataFrame:
    source_weights = (
        weights.toDF("name", "weight")
        .filter("weight > 0")
        .groupBy(_null_safe_join_key("name").alias("source"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = units.groupBy("source").agg(
        expr("sum(size * rows) AS source_size"), count("*").alias("units")
    )
    return source_sizes.join(source_weights, "source", "left").fillna({"weight": 0.0})


def _solve_water_filling(sources: DataFrame, share: float, max_copies: int) -> float:
    """Return the water-filling level: the words per unit of weight allocated to uncapped sources.

    Each iteration caps the sources that have reached their limit and redistributes the remaining
    budget, which raises the level.
    """
    limit = col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = level * col("weight") >= limit
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _round_copies(
    units: DataFrame,
    sources: DataFrame,
    workspace: scratch.Workspace,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Round each sampling unit's expected copy count using a tree reduction per source.

    Each tree node passes at most one undecided unit to its parent. A unit is all rows with the same
    key. Their expected copies are summed first, so only one copy is random regardless of the row
    count. ``stake`` is that copy's mass: its word count times its inclusion probability.
    """
    num_leaves = ceil(col("units") / fan_in)
    expected_copies = col("rate") * col("rows")
    level = lookup_join(units, sources.select("source", "units", "rate")).select(
        *units.columns,
        floor(expected_copies).alias("copies"),
        (expected_copies % 1 * col("size")).alias("stake"),
        bucket(num_leaves, lit(seed), "key").alias("node"),
    )
    decided = []
    max_nodes = sources.agg(F.max("units")).first()[0] or 1
    while max_nodes > 1:
        decided.append(level.filter("stake = 0"))
        seeded_hash = xxhash64(lit(seed), lit(max_nodes), "key")
        level = workspace.table(
            _run_pivotal_sampling(level.filter("stake > 0"), seeded_hash, fan_in),
            "level",
        )
        max_nodes = -(-max_nodes // fan_in)
    rounded_copies = col("copies") + expr("int(stake > 0 AND 2 * stake >= size)")
    decided.append(level.withColumn("copies", rounded_copies))
    return union_all(decided).select(*units.columns, "copies")


def _run_pivotal_sampling(
    units: DataFrame, seeded_hash: Column, fan_in: int
) -> DataFrame:
    """Run pivotal sampling within each node, largest unit first, leaving at most one undecided."""
    uniform_draw = (pmod(seeded_hash, lit(_HASH_RANGE)) / _HASH_RANGE).alias("luck")
    unit = struct("size", "key", "rows", "copies", "stake", uniform_draw)
    sorted_units = sort_array(collect_list(unit), asc=False).alias("units")
    initial_state = _build_sampling_state(
        lit(0), col("units")[0]["stake"], array().cast("array<int>")
    )
    remaining_indices = expr("slice(sequence(0, size(units) - 1), 2, size(units))")
    return (
        units.groupBy("source", "node")
        .agg(sorted_units)
        .withColumn("last", aggregate(remaining_indices, initial_state, _pivotal_step))
        .select("source", "node", "last", posexplode("units").alias("place", "unit"))
        .selectExpr(
            "source",
            "unit.key",
            "unit.size",
            "unit.rows",
            "unit.copies + int(array_contains(last.taken, place)) AS copies",
            "if(place = last.open, last.stake, 0D) AS stake",
            f"node div {fan_in} AS node",
        )
    )


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Reallocate mass between the current undecided unit and the unit at index ``challenger``.

    A randomly chosen winner receives their combined mass, capped at its size. Either the winner
    reaches probability 1 and is selected, or the loser drops to 0 and is rejected. The win
    probability preserves each unit's expected mass.
    """
    current, units = state["open"], col("units")
    total_mass = state["stake"] + units[challenger]["stake"]
    mass_if_won = least(total_mass, units[current]["size"])
    mass_if_lost = greatest(total_mass - units[challenger]["size"], lit(0.0))
    current_wins = (
        units[challenger]["luck"] * (mass_if_won - mass_if_lost)
        < state["stake"] - mass_if_lost
    )

    def build_next_state(winner: Column, loser: Column) -> Column:
        surplus = total_mass - units[winner]["size"]
        selected_state = _build_sampling_state(
            loser, surplus, array_append(state["taken"], winner)
        )
        return when(surplus >= 0, selected_state).otherwise(
            _build_sampling_state(winner, total_mass, state["taken"])
        )

    return when(current_wins, build_next_state(current, challenger)).otherwise(
        build_next_state(challenger, current)
    )


def _build_sampling_state(undecided: Column, mass: Column, selected: Column) -> Column:
    return struct(undecided.alias("open"), mass.alias("stake"), selected.alias("taken"))
