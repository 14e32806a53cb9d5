"""Mixing document sources to target weights by weighted fair queueing.

The shuffled documents of a source queue up; the virtual finish time of a
document is the number of words that its source has sent up to its end,
divided by the source's target. Taking documents in the order of their finish
times until the budget is spent serves every source in proportion to its
target. A source whose target exceeds its size queues up again, up to
``passes`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.running import running_total
from reviewlake.llm.words import free_name, words
from reviewlake.session import ensure_checkpoint_dir

WEIGHTS = (5, 2, 1)
CELLS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = 3) -> DataFrame:
    """Targets of ``sizes(source, source_size)`` that together equal all sizes.

    Sources in code-point order, null last, get the weights in turn. No target
    exceeds ``passes`` times its source's size; what that leaves over goes to
    the other sources by weight. Going through the sources by cap per weight,
    one is capped exactly if an equal share of what is left reaches its cap.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("_w", F.get(F.array(*[F.lit(w) for w in weights]), place % len(weights)))
    weighed = weighed.withColumn("_cap", F.col("source_size") * passes)
    order = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything)
    share = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0))) / F.sum("_w").over(
        order.rowsBetween(0, Window.unboundedFollowing)
    )
    capped = weighed.withColumn("_capped", F.col("_cap") <= share * F.col("_w"))
    rest = total - F.sum(F.when(F.col("_capped"), F.col("_cap")).otherwise(0)).over(everything)
    free = F.sum(F.when(F.col("_capped"), 0).otherwise(F.col("_w"))).over(everything)
    target = F.when(F.col("_capped"), F.col("_cap").cast("double")).otherwise(rest * F.col("_w") / free)
    return capped.select("source", "source_size", target.alias("target"))


def last_finish(items: DataFrame, budget: int) -> float:
    """The finish time before which documents of at most ``budget`` words end.

    ``items`` holds ``finish`` and ``size``. Each pass counts the words in
    4,096 equal cells of time and goes on inside the cell that overruns the
    budget, so the driver only ever sees 4,096 sums.
    """
    low, width, spent = 0.0, 2.0 / CELLS, 0
    for _ in range(3):
        cell = F.floor((F.col("finish") - low) / width)
        inside = items.where((F.col("finish") >= low) & (F.col("finish") < low + width * CELLS))
        sums = dict(inside.groupBy(cell.alias("c")).agg(F.sum("size")).collect())
        for at in range(CELLS):
            if spent + sums.get(at, 0) > budget:
                break
            spent += sums.get(at, 0)
        else:
            return low + width * CELLS
        low, width = low + at * width, width / CELLS
    return low


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = 3) -> DataFrame:
    """How often the mix takes each document of ``docs(doc_id, text, source)``.

    Returns doc_id, text_hash (xxhash64 of the text), size, source_size,
    target, copies and finish (virtual finish time of the first copy, null for
    a source without words). A null or blank text has size 0. Null sources
    count as one source; repeated rows are documents of their own. The order
    of a source's documents is a hash of their id and text, so reruns agree.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"), F.size(words(F.col("text"))).cast("long").alias("size")
    ).withColumn("shuffled", F.xxhash64("text_hash", "doc_id")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, passes)
    targets = targets.withColumnRenamed("source", "of")
    queued = (
        running_total(sized, ["source"], "shuffled", "size", "sent")
        .join(targets, F.col("source").eqNullSafe(F.col("of")), "left")
        .drop("of", "source", "shuffled")
        .checkpoint()
    )

    def finish(turn: Column | int) -> Column:
        ended = F.col("source_size") * turn + F.col("sent") + F.col("size")
        return F.when(F.col("target") > 0, ended / F.col("target"))

    budget = queued.agg(F.sum("size")).first()[0] or 0
    turns = queued.select("*", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("turn"))
    end = last_finish(turns.select(finish(F.col("turn")).alias("finish"), "size"), budget)
    copies = sum((F.when(finish(turn) < end, 1).otherwise(0) for turn in range(passes)), F.lit(0))
    return queued.select(
        "doc_id", "text_hash", "size", "source_size", "target", copies.alias("copies"), finish(0).alias("finish")
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = 3) -> DataFrame:
    """The documents of the mix with their columns unchanged, one row for each copy taken.

    The copies are sorted by finish time, so every stretch of the output holds
    the sources in proportion to their targets. Documents without words take
    nothing from the budget and are left out. Rows that agree in id and text
    are each taken as often, and as early, as the first of them.
    """
    number, id_name, hash_name, time = (free_name(docs, n) for n in ("copies", "mixed_id", "text_hash", "time"))
    lap = F.col("source_size") / F.col("target")
    taken = (
        mix(docs, weights, passes)
        .where((F.col("copies") > 0) & (F.col("size") > 0))
        .groupBy(F.col("doc_id").alias(id_name), F.col("text_hash").alias(hash_name))
        .agg(F.max("copies").alias(number), F.min(F.struct("finish", lap.alias("lap"))).alias(time))
    )
    same = F.col("doc_id").eqNullSafe(F.col(id_name)) & (F.xxhash64("text") == F.col(hash_name))
    turns = docs.join(taken, same).withColumn(number, F.explode(F.sequence(F.lit(0), F.col(number) - 1)))
    finish = F.col(time)["finish"] + F.col(number) * F.col(time)["lap"]
    return turns.orderBy(finish, hash_name, id_name).select(*docs.columns)
