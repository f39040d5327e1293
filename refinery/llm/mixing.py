"""Mixing sources into one training order whose proportions change over time, with DataFrame functions only.

Training time runs from 0 to 1. A source's *schedule* lists its weight at evenly spaced times, with straight lines
between them. The area under the schedule sets the source's share of the token budget, and the area up to a time
is its demand by then. The source's documents are laid end to end in a seeded order, once per epoch, and each is
placed at the time when demand reaches its middle.
"""

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from refinery.llm.documents import unpack_row, pack_row, word_count
from refinery.llm.exchange import shuffle_partitions
from refinery.operators.joins import join_on
from refinery.operators.ranking import add_running_totals
from refinery.sources.scratch import materialize

_SLOTS_PER_PARTITION = 4


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Each ``source`` of the documents with a ``schedule``, handed out in turn by code point order, null last."""
    sources = docs.select("source").distinct()
    numbered = add_running_totals(sources, [], [asc_nulls_last("source")], lit(1))
    choices = array(
        *(array(*(lit(float(weight)) for weight in schedule)) for schedule in schedules)
    )
    return numbered.select(
        "source",
        choices[((col("running") - 1) % len(schedules)).cast("int")].alias("schedule"),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget: float = 1.5,
    max_epochs: float = 2,
    size: Column | None = None,
    keys: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add to every document its ``size``, ``source_size``, its source's ``target``, and its ``positions`` in time.

    ``schedules`` has one row per ``source`` with a ``schedule``. The sources share ``budget`` times the size of
    the corpus. No target exceeds ``max_epochs`` times its source's size; the excess goes to the others by weight.
    A document is taken whole, once per position, so a source misses its target by at most half a document.
    ``size`` defaults to the words of ``text``. The order depends only on ``keys`` and ``seed``.

    Every row is returned, and repeated rows count as separate documents. A null source is a source of its own, and
    a null key is a value like any other. Null or negative sizes and weights count as 0. Documents without size,
    and those of a source without schedule or weight, get no position.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    # A slot is a range of draws, so a large source is spread over all tasks and their number changes no result.
    slot_bits = (
        shuffle_partitions(docs.sparkSession) * _SLOTS_PER_PARTITION
    ).bit_length()
    rows = docs.select(
        pack_row(),
        greatest(
            (word_count("text") if size is None else size).cast("long"), lit(0)
        ).alias("size"),
        xxhash64(lit(seed), *keys).alias("draw"),
    )
    # With the type that it has once saved, the slot needs no cast, and the join and the window share one shuffle.
    slot = struct("row.source", shiftright("draw", 64 - slot_bits)).cast(
        "struct<source string, number long>"
    )
    rows = rows.withColumn("slot", slot)

    slots = materialize(
        rows.groupBy("slot").agg(F.sum("size").alias("size")).select("*", "slot.source")
    )
    sources = slots.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = join_on(
        sources, _integrate_schedules(schedules), ["source"], "left", match_nulls=True
    )
    targets = _allocate_budget(sources, budget, max_epochs)
    starts = slots.select(
        "slot",
        "source",
        _preceding_size_sum("source", "slot.number").alias("slot_start"),
    )
    placed = rows.join(join_on(starts, targets, ["source"], match_nulls=True), "slot")
    placed = placed.withColumn(
        "middle",
        col("slot_start") + _preceding_size_sum("slot", "draw") + col("size") / 2,
    )

    epochs = sequence(lit(0), lit(math.ceil(max_epochs) - 1))
    demands = transform(
        epochs, lambda epoch: epoch * col("source_size") + col("middle")
    )
    met = F.filter(demands, lambda demand: (demand < col("target")) & (col("size") > 0))
    positions = transform(
        met, lambda demand: _time_at_area(demand / col("target") * col("weight"))
    )
    sizes = {name: col(name) for name in ("size", "source_size", "target")}
    return unpack_row(placed, sizes | {"positions": positions})


def training_order(plan: DataFrame) -> DataFrame:
    """A row per position of a planned document, with its ``epoch`` and ``position``, range-sorted by position.

    Equal positions are ordered by source. Documents without a position are left out.
    """
    rows = plan.select(pack_row(), posexplode("positions").alias("epoch", "position"))
    copies = unpack_row(rows, {"epoch": col("epoch"), "position": col("position")})
    return copies.drop("positions").orderBy("position", "source")


def number_rows(saved: DataFrame) -> DataFrame:
    """Add ``sequence``, counted from 0, to a scan of Parquet files that were written in order.

    A scan hands files to tasks in any order, so a row's number is worked out from its file's name and its place there.
    Rows that don't come from Parquet files are saved first.
    """
    try:
        rows = _with_file_row_index(saved)
    except AnalysisException:
        rows = _with_file_row_index(materialize(saved))
    files = add_running_totals(
        rows.groupBy("file").agg((F.max("place") + 1).alias("rows")),
        [],
        ["file"],
        col("rows"),
    )
    firsts = materialize(
        files.select("file", (col("running") - col("rows")).alias("first"))
    )
    return unpack_row(
        rows.join(firsts, "file"), {"sequence": col("first") + col("place")}
    )


def _with_file_row_index(saved: DataFrame) -> DataFrame:
    origin = saved.metadataColumn("_metadata")
    # Part numbers are padded to five digits only, so a longer name is a later one.
    file = struct(
        length(origin["file_path"]).alias("length"), origin["file_path"].alias("path")
    )
    return saved.select(
        pack_row(), file.alias("file"), origin["row_index"].alias("place")
    )


def _preceding_size_sum(group: str, order: str) -> Column:
    so_far = (
        Window.partitionBy(group)
        .orderBy(order, "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(so_far) - col("size")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Schedules of at least two knots, with the ``areas`` under them up to each knot and their whole ``weight``."""
    given = transform(
        "schedule", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    padded = when(F.size(given) > 1, given).otherwise(
        array_repeat(coalesce(get(given, 0), lit(0.0)), 2)
    )
    knots = col("schedule")
    steps = F.size("schedule") - 1
    areas = aggregate(
        sequence(lit(1), steps),
        array(lit(0.0)),
        lambda sums, knot: array_append(
            sums, sums[knot - 1] + (knots[knot - 1] + knots[knot]) / 2 / steps
        ),
    )
    one_each = schedules.groupBy("source").agg(F.max(padded).alias("schedule"))
    return one_each.withColumn("areas", areas).withColumn(
        "weight", element_at("areas", -1)
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Share the budget by weight without exceeding any source's limit.

    Sources fill up in the order of limit per weight. Supposing that all before one are full gives a level of
    tokens per weight for the rest, and the true level is the highest of those.
    """
    sources = materialize(sources.fillna(0.0, ["weight"]))
    size = col("source_size")
    weight = col("weight")
    order = [size / weight, "source"]
    by_size = add_running_totals(
        sources.filter(weight > 0).select("source", size, weight), [], order, size
    )
    by_size = by_size.select(
        "source", size, weight, ((col("running") - size) * max_epochs).alias("filled")
    )
    tokens = sources.agg(F.sum(size) * float(budget)).scalar()
    open_weight = col("group_total") - col("running") + weight
    level = (
        add_running_totals(by_size, [], order, weight)
        .agg(F.max((tokens - col("filled")) / open_weight))
        .first()[0]
    )
    return sources.withColumn(
        "target", least(size * float(max_epochs), weight * (level or 0.0))
    )


def _time_at_area(area: Column) -> Column:
    """The time by which the schedule has covered an area: find the step, then solve its quadratic."""
    knots = col("schedule")
    steps = F.size("schedule") - 1
    step = F.size(
        F.filter(F.slice("areas", 2, steps - 1), lambda covered: covered < area)
    )
    rest = (area - col("areas")[step]) * steps
    first = knots[step]
    rise = knots[step + 1] - knots[step]
    return (
        step
        + 2 * rest / (first + sqrt(greatest(first * first + 2 * rise * rest, lit(0.0))))
    ) / steps
