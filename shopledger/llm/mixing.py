"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of its shuffled documents, which restarts when exhausted. A document's virtual finish
time is the source's cumulative word count through that document, divided by the source's target. All queues are
range-sorted by that time and truncated at the budget, so every prefix of the mix is also in proportion.

Running sums use range partitions, so neither a large source nor a large number of sources ends up in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from shopledger.llm.steps import (
    adaptive_join,
    run_and_materialize,
    row_key,
    salted_join,
)
from shopledger.operators.frames import union_by_name, unique_column_name
from shopledger.operators.ordered import (
    OrderedGroups,
    remaining_sum,
    running_count,
    running_sum,
)
from shopledger.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixBudget:
    """Limits the mix to a ``share`` of the corpus word count and to ``max_epochs`` copies of each document."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mix(
    documents: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Compute how many times each row of ``documents`` (doc_id, text, source) is sampled into the mix.

    The budget is allocated by ``weights`` (source, weight). Each target is capped at ``max_epochs`` times its
    source's size, and the excess is redistributed. Returns doc_id, ``size`` (words split on ASCII whitespace),
    ``source_size``, the source's ``target``, the words ``taken`` including repeats, and the 1-based ``positions``
    of the copies in the mix. Documents are never split, so a source misses its target by at most its longest
    document. The result is deterministic.

    A null source is treated like any other. A source without a positive weight is not sampled, and duplicate
    weight rows are summed. Null or blank texts are never sampled. Every row counts, even with a null or duplicate
    doc_id. Other columns are ignored. Ties in finish time are broken by source, and empty input returns no rows.
    """
    return _build_plan(documents, weights, budget).select(
        "row.doc_id", "size", "source_size", "target", "taken", "positions"
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: MixBudget = MixBudget(),
    position: str | None = "position",
) -> DataFrame:
    """Return one row, with all columns, for each copy that ``plan_mix`` samples. Sort by ``position`` for the mix order.

    The position column overwrites any column of the same name; pass None to omit it. Rows with the same doc_id,
    text and source are all represented by one of them.
    """
    key_col = unique_column_name(documents, "key")
    temp_position_col = unique_column_name(documents, "place")
    plan = _build_plan(documents, weights, budget)
    # A string join key has exactly the same type on both sides, so the join reuses the deduplication shuffle.
    copies = plan.select(
        to_json(struct("row", "queue.source")).alias(key_col),
        explode("positions").alias(temp_position_col),
    )
    keyed = documents.withColumn(
        key_col, to_json(struct(row_key().alias("row"), col("source").alias("source")))
    )
    mixed = salted_join(copies, keyed.dropDuplicates([key_col]), key_col, "inner")
    return (
        mixed.withColumn(position, col(temp_position_col)) if position else mixed
    ).drop(*{key_col, temp_position_col} - {position})


def _build_plan(
    documents: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    # Wrap the source in a struct to make joins on it null-safe.
    source_key = struct("source").alias("queue")
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )

    def compute_plan() -> DataFrame:
        doc_sizes = materialize(
            documents.select(
                row_key().alias("row"), source_key, word_count.alias("size")
            )
        )
        shuffled = doc_sizes.withColumn("draw", xxhash64(lit(budget.seed), "row"))
        # Compute one global running sum; subtracting a source's offset gives the running sum within that source.
        ordered = OrderedGroups.in_slices(shuffled, [], ["queue", "draw", "row"])
        with_offsets = materialize(ordered.scan(end=running_sum("size")).rows())
        sources = with_offsets.groupBy("queue").agg(
            F.sum("size").alias("source_size"),
            F.min(col("end") - col("size")).alias("offset"),
        )
        source_weights = weights.groupBy(source_key).agg(
            F.sum(col("weight").cast("double")).alias("weight")
        )
        sources = materialize(
            sources.join(source_weights, "queue", "left").withColumn(
                "weight", greatest("weight", lit(0))
            )
        )
        word_budget = budget.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        with_targets = adaptive_join(
            with_offsets,
            _with_targets(sources, word_budget, budget.max_epochs),
            "queue",
            "inner",
        )
        has_words = col("size") > 0
        sampled = _assign_positions(
            with_targets.where(has_words), word_budget, budget.max_epochs
        )
        with_positions = union_by_name(
            [
                with_targets.where(has_words).join(sampled, "end", "left"),
                with_targets.where(~has_words),
            ]
        )
        positions = coalesce("positions", array())
        sampled_words = (col("size") * size(positions)).alias("taken")
        return with_positions.select(
            "row",
            "queue",
            "size",
            "source_size",
            "target",
            sampled_words,
            positions.alias("positions"),
        )

    return run_and_materialize(documents.sparkSession, compute_plan)


def _with_targets(sources: DataFrame, word_budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` = min(cap, level * weight), at the water-filling level where the targets sum to ``word_budget``.

    Sources saturate in order of cap / weight. Assuming that all sources before a given one are saturated gives a
    lower bound on the level for the rest, which is exact at the first unsaturated source.
    """
    cap = col("source_size") * max_epochs
    active_sources = sources.where(col("weight") > 0).withColumns(
        {"cap": cap, "full_at": cap / col("weight")}
    )
    ordered = OrderedGroups.in_slices(active_sources, [], ["full_at", "queue"])
    sums = ordered.scan(caps=running_sum("cap"), later=remaining_sum("weight")).rows()
    candidate_levels = (word_budget - (col("caps") - col("cap"))) / (
        col("weight") + coalesce("later", lit(0))
    )
    level = sums.agg(F.max(candidate_levels)).first()[0] or 0.0
    return sources.withColumn(
        "target", least(cap.cast("double"), level * col("weight"))
    )


def _assign_positions(
    documents: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Return each sampled document's ``positions`` in the mix, keyed by its unique ``end`` offset."""
    copies = documents.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    cumulative_words = col("epoch") * col("source_size") + col("end") - col("offset")
    candidates = copies.where(cumulative_words - col("size") < col("target"))
    finish_times = candidates.select(
        "end", "size", (cumulative_words / col("target")).alias("finish")
    )
    merged = OrderedGroups.in_slices(finish_times, [], ["finish", "end"]).scan(
        spent=running_sum("size"), position=running_count()
    )
    sampled = merged.rows().where(col("spent") <= word_budget)
    return sampled.groupBy("end").agg(
        sort_array(collect_list("position")).alias("positions")
    )
