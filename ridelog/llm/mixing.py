"""Mix data sources according to target weights that vary over training.

A *schedule* defines a source's weight at evenly spaced points from the start of training (0) to the end (1), with
linear interpolation between them; a single weight is constant. The area under the schedule determines the source's
share of the word budget. The area up to a given point, scaled to that share, is the source's cumulative demand. Each
source's documents are concatenated in a seeded order, repeated per epoch, and a document's *position* is the point at
which cumulative demand reaches its midpoint. Sorting by position satisfies all schedules at once. If the next document
would exceed the source's target, shorter documents from the rest of that epoch fill the gap.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.functions.text import column_named
from ridelog.llm.batches import map_text_batches
from ridelog.llm.prefix_sums import compute_prefix_sums
from ridelog.llm.rows import ADDRESS_COLUMNS, field, pack_with_address, unpack
from ridelog.llm.words import WHITESPACE, Words
from ridelog.operators.skew import LookupJoin, join_on_unique_keys
from ridelog.scratch import materialize_as_parquet

Schedule = Sequence[float]

# A text has fewer than 2^30 words, so there are at most 480 size classes.
_SIZE_CLASSES_PER_DOUBLING = 16


@dataclass(frozen=True)
class Curriculum:
    """Configuration for mixing sources.

    Attributes:
        schedules: A mapping from source to schedule, where unlisted sources get zero weight, or a list of schedules
            assigned round-robin to the sources sorted by code point, nulls last.
        budget: Number of words to sample, as a multiple of the corpus word count.
        max_epochs: Maximum number of passes over a source. Any shortfall is redistributed to other sources by weight.
        seed: Seed for the document order within each source, which determines the documents in a partial epoch.
    """

    schedules: Mapping[str | None, Schedule] | Sequence[Schedule]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        schedules = (
            self.schedules.values()
            if isinstance(self.schedules, Mapping)
            else self.schedules
        )
        if not schedules or not all(
            weights and min(weights) >= 0 for weights in schedules
        ):
            raise ValueError(
                "a curriculum needs schedules, each with at least one weight and none below 0"
            )

    def schedule(self, source: Column, rank: Column) -> Column:
        """Return the schedule for ``source``, whose zero-based index is ``rank``, as an array of at least two weights."""
        if not isinstance(self.schedules, Mapping):
            return F.array(*map(_schedule_weights, self.schedules))[
                (rank % len(self.schedules)).cast("int")
            ]
        cases = [
            F.when(source.eqNullSafe(name), _schedule_weights(weights))
            for name, weights in self.schedules.items()
        ]
        return F.coalesce(*cases, _schedule_weights([0]))


def plan_mix(
    docs: DataFrame,
    curriculum: Curriculum,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return one row per document with its id, ``size``, ``source_size``, ``target``, ``taken``, source and ``positions``.

    ``size`` is the word count, splitting on ASCII whitespace. ``target`` is the word budget of the document's source,
    and ``taken`` is the number of words the document contributes: its size times the number of ``positions``.
    Documents are sampled whole, and sample counts within a source differ by at most one. A source with short documents
    comes within a few words of its target, and no source deviates by more than half of its largest document.

    Null is treated as a regular source. A null or empty text has size 0 and is never sampled. Duplicate rows are
    separate documents. The result does not depend on row order or partitioning. Other columns are not read.
    """
    sizes_df = docs.select(
        *_document_size_columns(*map(column_named, (id_col, text_col, source_col)))
    )
    return _plan_mix(sizes_df, curriculum).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.col("source.name").alias(source_col),
        "positions",
    )


def mix_documents(
    docs: DataFrame,
    curriculum: Curriculum,
    *,
    with_position: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row once per position, range-sorted by position.

    All input columns are preserved. If ``with_position`` is set, a ``position`` column is added or replaced.
    """
    packed_df = pack_with_address(docs)
    plan_df = _plan_mix(
        packed_df.select(
            *ADDRESS_COLUMNS,
            *_document_size_columns(*map(field, (id_col, text_col, source_col))),
        ),
        curriculum,
    )
    sampled = materialize_as_parquet(
        plan_df.select(*ADDRESS_COLUMNS, "positions").filter(F.size("positions") > 0)
    )
    exploded_df = join_on_unique_keys(packed_df, sampled, ADDRESS_COLUMNS).select(
        "row", F.explode("positions").alias("position")
    )
    sorted_df = exploded_df.orderBy("position", field(source_col))
    return unpack(sorted_df, "position") if with_position else unpack(sorted_df)


def _schedule_weights(schedule: Schedule) -> Column:
    weights = [float(weight) for weight in schedule]
    return F.lit(weights * 2 if len(weights) == 1 else weights)


def _document_size_columns(
    doc_id: Column, text: Column, source: Column
) -> list[Column]:
    size = map_text_batches(
        text, "size bigint", lambda texts: [Words(texts, WHITESPACE).counts]
    )
    # Wrap the source in a struct to make it a null-safe join key.
    return [
        doc_id.alias("id"),
        F.struct(source.cast("string").alias("name")).alias("source"),
        size,
    ]


def _plan_mix(sizes_df: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add the ``source_size``, ``target`` and ``positions`` columns."""
    size, target = F.col("size"), F.col("target")
    order_by = ["source", F.xxhash64(F.lit(curriculum.seed), "id"), "id", "size"]
    offsets_df, totals = compute_prefix_sums(sizes_df, order_by, offset=size)
    sources_df = offsets_df.groupBy("source").agg(
        F.sum(size).alias("source_size"), F.min("offset").alias("source_offset")
    )
    targets = materialize_as_parquet(
        _allocate_budget(
            sources_df, curriculum, totals["offset"] * float(curriculum.budget)
        )
    )
    source_join = LookupJoin(offsets_df, ["source"])
    fillers_df = _select_gap_fillers(source_join.join(targets), curriculum.max_epochs)
    plan_df = source_join.join(
        materialize_as_parquet(targets.rows.join(fillers_df, "source", "left"))
    )

    filler_start = F.when(size > 0, F.try_element_at("fillers", "offset"))
    start_offsets = F.array_compact(
        F.array_append(
            _start_offsets_within_target(curriculum.max_epochs), filler_start
        )
    )
    return plan_df.withColumn(
        "positions",
        F.transform(
            start_offsets,
            lambda start: _schedule_inverse_cdf((start + size / 2) / target),
        ),
    )


def _start_offsets_within_target(max_epochs: int) -> Column:
    """Return the document's word offset within its source for each epoch in which it ends within the target."""
    size = F.col("size")
    first_offset = F.col("offset") - F.col("source_offset")
    start_offsets = F.array(
        *[first_offset + F.col("source_size") * epoch for epoch in range(max_epochs)]
    )
    return F.filter(
        start_offsets, lambda start: (size > 0) & (start + size <= F.col("target"))
    )


def _select_gap_fillers(plan_df: DataFrame, max_epochs: int) -> DataFrame:
    """Return each source's ``fillers``, mapping each gap-filling document's ``offset`` to its new start offset.

    The candidates are the first document in each size class that the last epoch did not reach. Those that fit are
    selected greedily, longest first. The shortest remaining one is then added if it brings the total closer to the target.
    """
    size = F.col("size")
    target = F.col("target")
    num_copies = F.size(_start_offsets_within_target(max_epochs))
    is_candidate = (num_copies < max_epochs) & (
        num_copies * F.col("source_size") <= target
    )
    by_size_class = plan_df.filter(size > 0).groupBy(
        "source", "target", F.floor(F.log2(size) * _SIZE_CLASSES_PER_DOUBLING)
    )
    candidate_offset = F.when(is_candidate, F.col("offset"))
    size_classes_df = by_size_class.agg(
        F.sum(size * num_copies).alias("words"),
        F.min(candidate_offset).alias("offset"),
        F.min_by(size, candidate_offset).alias("size"),
    )
    candidates = F.sort_array(
        F.collect_list(F.when(size.isNotNull(), F.struct(size, "offset")))
    ).alias("spares")
    sources_df = size_classes_df.groupBy("source", "target").agg(
        F.sum("words").alias("words"), candidates
    )

    def add_if_fits(acc: Column, candidate: Column, min_fit_fraction: float) -> Column:
        word_count, fillers = acc["words"], acc["fillers"]
        fits = (
            word_count + candidate["size"] * min_fit_fraction <= target
        ) & ~F.map_contains_key(fillers, candidate["offset"])
        updated_fillers = F.map_concat(
            fillers, F.create_map(candidate["offset"], word_count)
        ).alias("fillers")
        return F.when(
            fits,
            F.struct((word_count + candidate["size"]).alias("words"), updated_fillers),
        ).otherwise(acc)

    initial_state = F.struct(
        "words", F.create_map().cast("map<bigint, bigint>").alias("fillers")
    )
    greedy_state = F.aggregate(
        F.reverse("spares"),
        initial_state,
        lambda acc, candidate: add_if_fits(acc, candidate, 1),
    )
    final_state = F.aggregate(
        "spares", greedy_state, lambda acc, candidate: add_if_fits(acc, candidate, 0.5)
    )
    return sources_df.select("source", final_state["fillers"].alias("fillers"))


def _allocate_budget(
    sources_df: DataFrame, curriculum: Curriculum, budget: float
) -> DataFrame:
    """Add each source's ``schedule``, its cumulative ``areas`` at each schedule point, and its ``target``.

    Uses water-filling: targets are ``min(capacity, level * weight)`` at the level that uses the whole budget. Sources
    saturate in order of ``capacity / weight``. Assuming that exactly the sources before a given one are saturated
    yields a lower bound on the level. The bound is exact for one source, so the level is the maximum of these bounds.
    """
    schedule = F.col("schedule")
    weight = F.col("weight")
    source_name = F.col("source.name")
    ranked_df = compute_prefix_sums(
        sources_df, [source_name.asc_nulls_last()], rank=F.lit(1)
    ).rows
    num_steps = F.size(schedule) - 1

    def accumulate_area(areas: Column, step: Column) -> Column:
        return F.array_append(
            areas,
            areas[step - 1] + (schedule[step - 1] + schedule[step]) / 2 / num_steps,
        )

    weighted_df = (
        ranked_df.withColumn(
            "schedule", curriculum.schedule(source_name, F.col("rank"))
        )
        .withColumn(
            "areas",
            F.aggregate(F.sequence(F.lit(1), num_steps), F.lit([0.0]), accumulate_area),
        )
        .withColumn("weight", F.element_at("areas", -1))
    )
    capacity = F.col("source_size") * curriculum.max_epochs
    # Sort in reverse saturation order, so each source's prefix sums cover the sources that saturate after it.
    order_by = [weight / capacity, "rank"]
    cumulative_df, totals = compute_prefix_sums(
        weighted_df.filter(capacity > 0), order_by, supplies=capacity, weights=weight
    )
    saturated_capacity = totals["supplies"] - F.col("supplies") - capacity
    level = (
        cumulative_df.agg(
            F.max(F.try_divide(budget - saturated_capacity, F.col("weights") + weight))
        ).first()[0]
        or 0.0
    )
    target = F.least(capacity, weight * level).alias("target")
    return weighted_df.select(
        "source", "source_size", "source_offset", "schedule", "areas", target
    )


def _schedule_inverse_cdf(fraction: Column) -> Column:
    """Return the position at which the area under the row's schedule reaches ``fraction`` (> 0) of its total."""
    schedule = F.col("schedule")
    areas = F.col("areas")
    num_steps = F.size(schedule) - 1
    target_area = fraction * F.element_at(areas, -1)
    step = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    height = schedule[step]
    slope = schedule[step + 1] - schedule[step]
    remaining_area = (target_area - areas[step]) * num_steps
    # Solve height * x + slope * x^2 / 2 = remaining_area, using the form that is also valid for a zero slope.
    step_fraction = (
        2
        * remaining_area
        / (
            height
            + F.sqrt(
                F.greatest(height * height + 2 * slope * remaining_area, F.lit(0.0))
            )
        )
    )
    return (step + step_fraction) / num_steps
