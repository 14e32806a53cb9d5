"""Sharding by balanced label propagation.

A link is a set of documents that belong together. The few links that take a
good part of a shard, or more than one, are placed first, since no quota could
bring them together once their shards have filled up. All other documents start
on hashed shards. In every round the documents of a link look at where their
neighbours are and ask to move to the shard that holds most of them. Quotas
admit only as many moves as free places and opposite moves allow, so no shard
ever grows beyond its share. Documents without neighbours fill the remaining
places.

Documents of one link on one shard are interchangeable, so the rounds work on
blocks ``(link, shard, n)``: at most ``n_shards`` rows for a link, however many
documents it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from reviewlake.llm.running import running_total
from reviewlake.session import ensure_checkpoint_dir

LARGE_LINK = 1000


def pick(values: list[int], at: Column) -> Column:
    """The value of a short constant list at a position."""
    return F.get(F.array(*[F.lit(int(v)).cast("long") for v in values]), at.cast("int"))


def shard_loads(blocks: DataFrame, n_shards: int) -> list[int]:
    loads = dict(blocks.groupBy("shard").agg(F.sum("n")).collect())
    return [loads.get(shard, 0) for shard in range(n_shards)]


def place_large(links: list[tuple], capacity: list[int]) -> list[tuple]:
    """Blocks ``(link, shard, n)`` for ``links(link, n)``, which come largest first.

    A link goes to the fullest shard that still holds all of it. One that fits
    nowhere fills the emptiest shards until the rest of it fits.
    """
    room, blocks = list(capacity), []
    for link, n in links:
        while n:
            fitting = [shard for shard, free in enumerate(room) if free >= n]
            shard = min(fitting, key=room.__getitem__) if fitting else room.index(max(room))
            taken = min(n, room[shard])
            blocks.append((link, shard, taken))
            room[shard] -= taken
            n -= taken
    return blocks


def quotas(wanted: dict[tuple[int, int], int], room: list[int]) -> list[int]:
    """Moves admitted from each shard to each other, as a flat list.

    Opposite moves swap places; the free places of a shard are shared among
    the others in proportion to what is still asked for, down to the last one.
    """
    shards = range(len(room))
    admitted = {(a, b): min(n, wanted.get((b, a), 0)) for (a, b), n in wanted.items()}
    left = {pair: n - admitted[pair] for pair, n in wanted.items()}
    for b in shards:
        asked = sum(left.get((a, b), 0) for a in shards)
        given, before = min(asked, max(0, room[b])), 0
        for a in shards:
            if n := left.get((a, b), 0):
                admitted[a, b] += given * (before + n) // asked - given * before // asked
                before += n
    return [admitted.get((a, b), 0) for a in shards for b in shards]


def propagate(blocks: DataFrame, capacity: list[int], rounds: int) -> DataFrame:
    """Move the documents of ``blocks(link, shard, n)`` towards their neighbours."""
    n_shards = len(capacity)
    for _ in range(rounds):
        room = [c - load for c, load in zip(capacity, shard_loads(blocks, n_shards))]
        # A full shard attracts nobody new; ties go to a shard by hash, so no shard is favoured.
        pull = F.struct(pick([int(r > 0) for r in room], F.col("shard")), "n", F.xxhash64("link", "shard"), "shard")
        best = blocks.groupBy("link").agg(F.max(pull).getField("shard").alias("target"))
        moves = (
            blocks.join(best, "link")
            .where(F.col("shard") != F.col("target"))
            .withColumn("route", F.col("shard") * n_shards + F.col("target"))
            .withColumn("mixed", F.xxhash64("link", "target"))
            .checkpoint()
        )
        wanted = {divmod(route, n_shards): n for route, n in moves.groupBy("route").agg(F.sum("n")).collect()}
        admitted = quotas(wanted, room)
        if not sum(admitted):
            break
        quota = pick(admitted, F.col("route"))
        moved = running_total(moves, ["route"], "mixed", "n", "before").withColumn(
            "moved", F.greatest(F.lit(0), F.least(F.col("n"), quota - F.col("before")))
        )
        leaving = F.struct("shard", (-F.col("moved")).alias("n"))
        arriving = F.struct(F.col("target").alias("shard"), F.col("moved").alias("n"))
        changes = moved.where("moved > 0").select("link", F.inline(F.array(leaving, arriving)))
        blocks = blocks.unionByName(changes).groupBy("link", "shard").agg(F.sum("n").alias("n")).where("n > 0").checkpoint()
    return blocks


def shard_documents(items: DataFrame, n_shards: int = 16, rounds: int = 6) -> DataFrame:
    """Put ``items(..., link)`` on shards whose row counts differ by at most one.

    Adds ``shard`` and ``slot`` (gapless from 0 on each shard). Items that
    share a ``link`` are kept together as far as the equal shares allow; a
    link with more items than a shard holds spreads over as few as it can. A
    null link has no neighbours. An empty table gives an empty result. Columns
    called ``shard`` or ``slot`` are replaced; all others stay as they are.
    """
    ensure_checkpoint_dir(items.sparkSession)
    columns = [name for name in items.columns if name not in ("shard", "slot")]
    # The given columns travel as one value, so that none of them meets a name used here.
    items = items.select(
        F.struct(*columns).alias("given"), "link", F.xxhash64(*columns).alias("mixed"), F.lit(1).cast("long").alias("one")
    ).checkpoint()
    total = items.count()
    capacity = [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]

    def is_large(members: Column) -> Column:
        """Whether a link takes a good part of a shard; fewer than about ``n_shards`` squared links can."""
        return members * n_shards > total // n_shards

    together = items.where("link is not null").groupBy("link")
    large = together.agg(F.count("*").alias("n")).where((F.col("n") > 1) & is_large(F.col("n")))
    settled = place_large(large.orderBy(F.desc("n"), "link").collect(), capacity)
    taken = [sum(n for _, at, n in settled if at == shard) for shard in range(n_shards)]
    room = [c - t for c, t in zip(capacity, taken)]

    # The others start in proportion to the places left.
    place = F.pmod("mixed", F.lit(max(1, sum(room))))
    start = sum((F.when(place >= sum(room[:k]), 1).otherwise(0) for k in range(1, n_shards)), F.lit(0))
    counts = F.array(*[F.count_if(start == shard) for shard in range(n_shards)])
    linked = together.agg(counts.alias("counts"), F.count("*").alias("members"))
    blocks = (
        linked.where((F.col("members") > 1) & ~is_large(F.col("members")))
        .select("link", F.posexplode("counts").alias("shard", "n"))
        .where("n > 0")
        .checkpoint()
    )
    schema = StructType([items.schema["link"], StructField("shard", IntegerType()), StructField("n", LongType())])
    settled = items.sparkSession.createDataFrame(settled, schema)
    blocks = propagate(blocks, room, rounds).unionByName(settled).checkpoint()

    # The members of a link fill its blocks in hashed order.
    spans = blocks.groupBy("link").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("spans"))
    ranked = running_total(items.join(blocks.select("link").distinct(), "link", "left_semi").checkpoint(), ["link"], "mixed", "one", "rank")
    step = F.struct(F.lit(None).cast("int").alias("shard"), F.col("rank").cast("long").alias("left"))
    walk = F.aggregate(
        "spans",
        step,
        lambda at, span: F.struct(
            F.when(at["left"] >= 0, span["shard"]).otherwise(at["shard"]).alias("shard"),
            F.when(at["left"] >= 0, at["left"] - span["n"]).otherwise(at["left"]).alias("left"),
        ),
    )
    members = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["n"])
    # Links placed first have the first slots. The other slots follow the link,
    # so a shard that is over its share gives up whole links. Only links of many
    # rows may be cut, and their rows spread over all slots, so that no task has
    # to number one link alone.
    by_link = F.when(members > LARGE_LINK, F.col("mixed")).otherwise(F.xxhash64("link"))
    placed = ranked.join(spans, "link").select(
        *items.columns, walk.getField("shard").alias("shard"), by_link.alias("by_link"), is_large(members).alias("large")
    ).checkpoint()
    slot = F.col("slot") + F.when(F.col("large"), 0).otherwise(pick(taken, F.col("shard")))
    placed = running_total(placed, ["shard", "large"], "by_link", "one", "slot").withColumn("slot", slot)
    placed = placed.drop("by_link", "large").checkpoint()

    kept = placed.where(F.col("slot") < pick(capacity, F.col("shard")))
    full = [min(load, c) for load, c in zip(shard_loads(placed.withColumnRenamed("one", "n"), n_shards), capacity)]
    surplus = placed.where(F.col("slot") >= pick(capacity, F.col("shard"))).drop("shard", "slot")
    alone = items.join(blocks.select("link").distinct(), "link", "left_anti")
    rest = running_total(surplus.unionByName(alone).checkpoint(), [], "mixed", "one", "rank")
    first = [sum(c - f for c, f in zip(capacity[:shard], full[:shard])) for shard in range(n_shards)]
    shard = sum((F.when(F.col("rank") >= F.lit(first[k]), 1).otherwise(0) for k in range(1, n_shards)), F.lit(0))
    rest = rest.withColumn("shard", shard).withColumn(
        "slot", pick(full, F.col("shard")) + F.col("rank") - pick(first, F.col("shard"))
    )
    shown = [*[F.col("given")[name].alias(name) for name in columns], F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot")]
    return kept.select(*shown).unionByName(rest.select(*shown))
