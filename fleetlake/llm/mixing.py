"""Mix sources to target weights by pivotal dependent rounding.

A source's target over its size says how often each of its documents should
enter the mix, for example 1.4 times: once for sure and once more with
probability 0.4. Rounding every document alone would miss the target at random.
Instead two undecided documents trade probability, with the words they stand
for kept constant, until one of them is decided; the other meets the next. Each
document's expected number of copies stays what it was, and a source's
words stay at their target.

Documents trade inside blocks of about ``BLOCK``. What stays undecided, one
document a block, enters the next level of blocks, up to one for each source.
The last one of a source is rounded, and the documents of its last block make
up for the words that this adds or leaves out, as a long text may weigh more
than all others of a small source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import word_count
from fleetlake.session import checkpointed

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK = 256


def mix_sources(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights=WEIGHTS, seed: int = 7
) -> DataFrame:
    """One row per row of ``docs``: how many of its words the mix takes.

    A document's size is its number of words. Sources in code-point order, null
    last, weigh ``weights`` in turn and share the sum of all sizes; no target
    exceeds ``MOST_COPIES`` times its source. Documents without words are taken
    0 words. Choices depend on keys and ``seed`` alone, so reruns agree.
    Columns: ``key``, size, source_size, target, taken, copies.
    """
    rows = checkpointed(
        docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"))
    )
    targets = checkpointed(source_targets(rows, weights))
    rows = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    rate = F.least(F.lit(float(MOST_COPIES)), F.col("target") / F.col("source_size"))
    open_rows = rows.where("size > 0").select(
        "rank",
        F.ceil(F.col("documents") / BLOCK).alias("blocks"),
        F.struct(F.col("size").cast("double").alias("size"), "id", (rate - F.floor(rate)).alias("share")).alias("item"),
    )
    chosen = _round_shares(open_rows, seed).join(targets, "rank")
    whole = F.floor(rate) + F.col("extra")
    found = chosen.select("id", F.col("size").cast("bigint"), "source_size", "target", whole.alias("copies"))
    empty = rows.where("size = 0").select("id", "size", "source_size", "target", F.lit(0).cast("bigint").alias("copies"))
    return found.unionByName(empty).select(
        F.col("id").alias(key), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def source_targets(rows: DataFrame, weights=WEIGHTS) -> DataFrame:
    """(source, rank, documents, source_size, target) from rows of (source, size).

    Targets share the total by weight. Where one would pass its limit it stops
    there and the others share the rest: with sources in order of limit over
    weight, the first whose share fits its limit settles the share of all.
    """
    sources = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, True)).alias("documents")
    )
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = (
        sources.withColumn("rank", F.row_number().over(in_order) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.lit(float(MOST_COPIES)) * F.col("source_size"))
    )
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    heft = F.sum("weight").over(full_first.rowsBetween(0, Window.unboundedFollowing))
    shared = sources.withColumn("level", rest / heft)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))
    level = F.min(fits).over(everything)["level"]
    return shared.select(
        "source", "rank", "documents", "source_size", F.least("limit", level * F.col("weight")).alias("target")
    )


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _trade(state: Column, item: Column, seed: int) -> Column:
    """Trade shares between the undecided document and the next until one of them is 0 or 1."""
    held = state["held"]
    mass = held["share"] * held["size"] + item["share"] * item["size"]

    def settle(x: Column) -> Column:
        most, least = F.least(F.lit(1.0), x["mass"] / held["size"]), F.greatest(
            F.lit(0.0), (x["mass"] - item["size"]) / held["size"]
        )
        up = x["draw"] * (most - least) < held["share"] - least
        # Up: the held document gets all it can; it is decided if that is a whole copy. Down: the next one does.
        held_done = F.when(up, x["mass"] >= held["size"]).otherwise(x["mass"] < item["size"])
        return _let(F.struct(up.alias("up"), held_done.alias("held_done")), lambda y: step(x, y))

    def step(x: Column, y: Column) -> Column:
        one = y["up"] == y["held_done"]  # the decided document is taken once more, else not
        done, stays = F.when(y["held_done"], held).otherwise(item), F.when(y["held_done"], item).otherwise(held)
        left = x["mass"] - F.when(one, done["size"]).otherwise(0.0)
        share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), left / stays["size"]))
        return F.struct(
            F.struct(stays["size"].alias("size"), stays["id"].alias("id"), share.alias("share")).alias("held"),
            F.array_append(state["done"], _decided(done, one)).alias("done"),
        )

    return _let(F.struct(mass.alias("mass"), _draw(seed, held["id"], item["id"]).alias("draw")), settle)


def _decided(item: Column, taken: Column) -> Column:
    return F.struct(item["size"].alias("size"), item["id"].alias("id"), taken.cast("int").alias("extra"))


def _balanced(state: Column, none: Column) -> Column:
    """The last block's decisions, with the undecided document rounded and others changed to offset that.

    ``gap`` is what the source still lacks; a document whose change brings it
    closer to zero is changed, long ones first.
    """
    held = state["held"]
    items = F.sort_array(F.array_append(state["done"], _decided(held, F.lit(False))), asc=False)
    start = F.struct((held["share"] * held["size"]).alias("gap"), none.alias("done"))

    def settle(so_far: Column, item: Column) -> Column:
        add = (item["extra"] == 0) & (so_far["gap"] > item["size"] / 2)
        drop = (item["extra"] == 1) & (so_far["gap"] < -item["size"] / 2)
        change = add.cast("int") - drop.cast("int")
        return F.struct(
            (so_far["gap"] - change * item["size"]).alias("gap"),
            F.array_append(so_far["done"], _decided(item, item["extra"] + change)).alias("done"),
        )

    return F.aggregate(items, start, settle)["done"]


def _draw(seed: int, *ids: Column) -> Column:
    """A number in [0, 1) that depends on the documents alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *ids), F.lit(1 << 52)) / float(1 << 52)


def _round_shares(items: DataFrame, seed: int) -> DataFrame:
    """(rank, id, size, extra): the rounded share of every item of each source."""
    id_type = items.schema["item"].dataType["id"].dataType.simpleString()
    none = F.expr("array()").cast(f"array<struct<size:double,id:{id_type},extra:int>>")
    decided, level = [], seed
    while True:
        block = F.pmod(F.xxhash64(F.lit(level), "item.id"), F.col("blocks"))
        blocks = items.groupBy("rank", "blocks", block.alias("block")).agg(
            F.sort_array(F.collect_list("item"), asc=False).alias("items")
        )
        start = F.struct(F.element_at("items", 1).alias("held"), none.alias("done"))
        rest = F.slice("items", F.lit(2), F.size("items"))
        traded = blocks.select(
            "rank", "blocks", F.aggregate(rest, start, lambda state, item: _trade(state, item, level)).alias("state")
        )
        done = F.when(F.col("blocks") > 1, F.col("state.done")).otherwise(_balanced(F.col("state"), none))
        merged = checkpointed(traded.select("rank", "blocks", F.col("state.held").alias("item"), done.alias("done")))
        decided.append(merged.select("rank", F.explode("done").alias("done")).select("rank", "done.*"))
        items = merged.where("blocks > 1").select("rank", F.ceil(F.col("blocks") / BLOCK).alias("blocks"), "item")
        if items.isEmpty():
            return reduce(DataFrame.unionByName, decided)
        level += 1


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: documents taken more than once repeat, those not taken are left out."""
    copies = mix_sources(docs, key, text, source).where("copies > 0").groupBy(key).agg(F.max("copies").alias("_copies"))
    times = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))
    return docs.join(copies, key).withColumn("_copy", times).select(*docs.columns)
