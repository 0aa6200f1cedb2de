"""Curriculum data mixing with source weights that vary over the course of training.

A source's *schedule* is an array of weights at evenly spaced knots from the start of training to the end,
linearly interpolated. Its integral determines the source's share of the word budget, and its shape determines when
those words are used. A document is scheduled when its source's cumulative demand reaches the document's midpoint.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.llm.frames import AliasedColumns, get_shuffle_partitions
from ticketrail.operators.ordering import (
    preceding_frame,
    assign_sorted_blocks,
    with_running_totals,
)
from ticketrail.storage.workspace import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BLOCKS_PER_TASK = 4
_TRAINING_ORDER = ("position", "source_key", "draw")
# Decimal sums are independent of row order, so reruns give bit-identical results.
_DECIMAL_TYPE = "decimal(38, 18)"


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``budget`` times the corpus word count, capped at ``max_epochs`` passes per source.

    ``seed`` controls the random order of documents within each source.
    """

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        if not (self.budget >= 0 and self.max_epochs > 0):
            raise ValueError(f"settings out of range: {self}")


def assign_schedules_round_robin(
    sources: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to a single-column DataFrame's distinct values, in code point order, nulls last."""
    sorted_sources = assign_sorted_blocks(
        sources.toDF("source").distinct(), F.asc_nulls_last("source")
    )
    numbered = with_running_totals(sorted_sources, [], ["row_id"], number=F.lit(1))
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = ((F.col("number") - 1) % len(schedules)).cast("int")
    return numbered.select("source", schedule_array[schedule_index].alias("weights"))


def allocate_words(
    docs: DataFrame, schedules: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add each document's ``size``, ``source_size``, ``target``, ``taken`` and training ``positions``.

    ``schedules`` has one (``source``, ``weights``) row per source, with weight arrays of equal length. A source's
    target is capped at ``max_epochs`` times its size, and the excess is redistributed to the others by weight.
    Documents are never split, so each source's allocation is within half a document of its target. A position is
    the cumulative word demand across all sources at the time the document is scheduled.

    Null is treated as a regular source, and a source without a schedule is allocated no words. Null and blank texts
    have size 0 and are never sampled. Duplicate rows and rows with null ids count as separate documents. Input
    columns pass through unless replaced by an output column of the same name.
    """
    aliased, allocations = _compute_allocations(docs, schedules, settings)
    output_cols = ("size", "source_size", "target", "taken", "positions")
    return aliased.restore(allocations, {name: F.col(name) for name in output_cols})


def build_training_mix(
    docs: DataFrame, schedules: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return one row per document occurrence allocated by ``allocate_words``, globally sorted by ``position``."""
    aliased, allocations = _compute_allocations(docs, schedules, settings)
    occurrences = allocations.withColumn("position", F.explode("positions")).orderBy(
        *_TRAINING_ORDER
    )
    return aliased.restore(occurrences, {"position": F.col("position")})


def summarise_mix_by_document(
    docs: DataFrame, schedules: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Aggregate the ``build_training_mix`` sequence by ``doc_id`` and ``source``, with the ``allocate_words`` metrics.

    ``taken``, ``positions`` and ``places`` are derived from the globally sorted occurrences. ``places`` holds their
    zero-based indices in the full sequence and is empty for unused documents. Duplicate rows remain separate documents.
    """
    column_names = {"id_col": "doc_id", "source_col": "source", "text_col": "text"}
    docs = docs.select(settings.id_col, settings.source_col, settings.text_col).toDF(
        *column_names.values()
    )
    aliased, df = _compute_allocations(
        docs, schedules, replace(settings, **column_names)
    )
    metric_cols = ("size", "source_size", "target")
    df = df.withColumn("position", F.explode_outer("positions"))
    df = aliased.restore(
        df, {name: F.col(name) for name in (*metric_cols, *_TRAINING_ORDER, "middle")}
    )
    sorted_df = assign_sorted_blocks(df.drop("text"), *_TRAINING_ORDER, "middle")

    doc_cols = ("doc_id", "source", *metric_cols)
    occurrences = with_running_totals(
        sorted_df.dropna(subset="position"), [], ["row_id"], number=F.lit(1)
    )
    used_docs = occurrences.groupBy(*doc_cols, "middle").agg(
        F.sum("size").alias("taken"),
        F.sort_array(F.collect_list("position")).alias("positions"),
        F.sort_array(F.collect_list(F.col("number") - 1)).alias("places"),
    )
    empty_array = F.array().cast("array<long>")
    unused_docs = sorted_df.filter(F.col("position").isNull()).select(*doc_cols)
    return used_docs.drop("middle").unionByName(
        unused_docs.withColumns(
            dict(taken=F.lit(0), positions=empty_array, places=empty_array)
        )
    )


def _compute_allocations(
    docs: DataFrame, schedules: DataFrame, settings: MixSettings
) -> tuple[AliasedColumns, DataFrame]:
    text = F.col(settings.text_col)
    aliased = AliasedColumns(
        docs,
        source_key=_source_key(F.col(settings.source_col)),
        size=F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "long"
        ),
        draw=F.shiftrightunsigned(
            F.xxhash64(F.lit(settings.seed), settings.id_col, text), 1
        ),
    )
    # Compute running totals in blocks of consecutive hash values to spread a large source across all tasks.
    block_width = 2**63 // (_BLOCKS_PER_TASK * get_shuffle_partitions(docs))
    df = aliased.rows.withColumn("block", F.expr(f"draw DIV {block_width}"))
    blocks = checkpoint(
        df.groupBy("source_key", "block").agg(F.sum("size").alias("block_size"))
    )
    sources, total_rates = _compute_source_demands(blocks, schedules, settings)

    block_offset = F.sum("block_size").over(
        preceding_frame(Window.partitionBy("source_key").orderBy("block"))
    )
    blocks = blocks.withColumn("block_start", F.coalesce(block_offset, F.lit(0))).join(
        sources, "source_key"
    )
    offset_in_block = F.sum("size").over(
        preceding_frame(Window.partitionBy("source_key", "block").orderBy("draw"))
    )
    midpoint = (
        F.col("block_start") + F.coalesce(offset_in_block, F.lit(0)) + F.col("size") / 2
    )
    df = df.join(blocks, ["source_key", "block"]).withColumn("middle", midpoint)

    def compute_position(_: Column, epoch: Column) -> Column:
        time = _invert_cumulative_demand(
            F.col("rates"), epoch * F.col("source_size") + F.col("middle")
        )
        return F.round(_cumulative_demand(F.lit(total_rates), time)).cast("long")

    num_epochs = F.floor((F.col("target") - F.col("middle")) / F.col("source_size")) + 1
    num_occurrences = F.when(F.col("size") > 0, num_epochs).otherwise(0).cast("int")
    positions = F.transform(F.array_repeat(F.lit(0), num_occurrences), compute_position)
    return aliased, df.withColumns(
        {"taken": num_occurrences * F.col("size"), "positions": positions}
    )


def _compute_source_demands(
    blocks: DataFrame, schedules: DataFrame, settings: MixSettings
) -> tuple[DataFrame, list[float]]:
    """Return each source's size, ``target`` and ``rates`` (its schedule scaled to the target), plus per-knot total rates."""
    schedules = checkpoint(
        schedules.select(
            _source_key(F.col("source")).alias("source_key"),
            F.col("weights").cast("array<double>"),
        )
    )
    num_knots = _validate_schedule_length(schedules)
    source_sizes = blocks.groupBy("source_key").agg(
        F.sum("block_size").alias("source_size")
    )
    weights = F.coalesce("weights", F.lit([0.0] * num_knots))
    sources = source_sizes.join(schedules, "source_key", "left").withColumn(
        "weights", weights
    )
    sources = checkpoint(
        sources.withColumn(
            "area", _cumulative_demand(F.col("weights"), F.lit(num_knots - 1.0))
        )
    )

    cap = F.col("source_size") * settings.max_epochs
    target = F.least(
        cap.cast("double"),
        F.col("area") * _solve_water_filling(sources, cap, settings.budget),
    )
    rates = F.transform(
        "weights",
        lambda weight: F.coalesce(F.try_divide(weight * target, "area"), F.lit(0.0)),
    )
    sources = sources.select(
        "source_key", "source_size", target.alias("target"), rates.alias("rates")
    )
    total_rates = sources.agg(
        *(_exact_sum(F.col("rates")[knot]) for knot in range(num_knots))
    ).first()
    return sources, list(total_rates)


def _validate_schedule_length(schedules: DataFrame) -> int:
    length = F.coalesce(F.array_size("weights"), F.lit(0))
    is_valid = F.forall(
        "weights",
        lambda weight: weight.isNotNull() & (weight >= 0) & (weight < float("inf")),
    )
    checks = (
        F.min(length),
        F.max(length),
        F.bool_and(is_valid),
        F.count("*") - F.count_distinct("source_key"),
    )
    min_length, max_length, all_valid, num_duplicates = schedules.agg(*checks).first()
    if max_length is not None and (
        min_length < max(max_length, 2) or not all_valid or num_duplicates
    ):
        raise ValueError(
            "each source needs one schedule of two or more finite weights from 0, all of one length"
        )
    return max_length or 2


def _solve_water_filling(sources: DataFrame, cap: Column, budget: float) -> float:
    """Return the words per unit of weight for uncapped sources, iterating until no more sources reach their cap."""
    level = 0.0
    while True:
        is_capped = F.col("area") * level >= cap
        aggregates = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            _exact_sum(F.when(~is_capped, F.col("area"))),
        )
        total_words, capped_words, uncapped_area = sources.agg(*aggregates).first()
        next_level = (
            uncapped_area
            and (budget * total_words - (capped_words or 0)) / uncapped_area
        )
        if next_level <= level:
            return level
        level = next_level


def _cumulative_demand(rates: Column, time: Column) -> Column:
    """Integrate ``rates`` up to ``time``, measured in schedule steps."""

    def integrate(end_time: Column) -> Column:
        def add_step(acc: Column, step: Column) -> Column:
            fraction = F.least(F.greatest(end_time - step, F.lit(0.0)), F.lit(1.0))
            return acc + fraction * (
                rates[step] + (rates[step + 1] - rates[step]) * fraction / 2
            )

        return F.aggregate(_step_indices(rates), F.lit(0.0), add_step)

    return F.transform(F.array(time), integrate)[0]


def _invert_cumulative_demand(rates: Column, demand: Column) -> Column:
    """Invert ``_cumulative_demand`` by consuming whole steps, then solving a quadratic for the final partial step."""

    def consume_step(state: Column, step: Column) -> Column:
        rate = rates[step]
        slope = rates[step + 1] - rates[step]
        remaining = state["rest"]
        root = F.try_divide(
            2 * remaining,
            rate + F.sqrt(F.greatest(rate * rate + 2 * slope * remaining, F.lit(0.0))),
        )
        fraction = (
            F.when(remaining <= 0, 0.0)
            .when(remaining >= rate + slope / 2, 1.0)
            .otherwise(root)
        )
        return F.struct(
            (state["moment"] + fraction).alias("moment"),
            (remaining - rate - slope / 2).alias("rest"),
        )

    initial_state = F.struct(F.lit(0.0).alias("moment"), demand.alias("rest"))
    return F.aggregate(
        _step_indices(rates),
        initial_state.cast("struct<moment: double, rest: double>"),
        consume_step,
    )["moment"]


def _step_indices(rates: Column) -> Column:
    return F.sequence(F.lit(0), F.size(rates) - 2)


def _source_key(source: Column) -> Column:
    """Build a null-safe join key that keeps a null source distinct from all other values."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _exact_sum(value: Column) -> Column:
    return F.coalesce(F.sum(value.cast(_DECIMAL_TYPE)).cast("double"), F.lit(0.0))
