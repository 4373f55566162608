"""The trie of conversations' shared beginnings, by Spark SQL's ROLLUP.

Turns become ids that also hold their position, four to a row: a block. ROLLUP over
the four columns gives every prefix inside a block, and grouping_id tells its length.
A long conversation has further blocks, each keyed by the node at which the block
before it ends, so all depths are aggregated in one pass.

Sums over subtrees need no walk either. A node belongs to its smallest member, and a
conversation owns an unbroken stretch of nodes down to its own end. What its owned
nodes add up to is known after a first pass; a second one sums that over members.

Defined results: null roles and texts count as empty; turns are ordered by their
number, null first, equal numbers by a hash of role and text; rows without a
conversation are left out; a conversation without turns is a member of the root
only; no conversations give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.arrays import words
from panelcast.operators.ordering import positions_within
from panelcast.workspace import checkpointed

WIDTH = 4
PREFIXES = files(__package__).joinpath("prefix_trie.sql").read_text()
KEY = ["k1", "k2"]
#: Rows of one conversation that a single window takes; more are summed in steps.
SPAN = 4_096
ENDS_PER_ROW_BITS = 10


def _before(df: DataFrame, at: Column, total: Callable[[str], Column],
            join: Callable[[Column, Column], Column], columns: dict[str, str]) -> DataFrame:
    """Add each row's total over its conversation's earlier rows, under new names.

    Totals run inside spans of rows; only conversations with several spans get what
    earlier spans add up to.
    """
    df = df.withColumn("at", at).withColumn("span", F.floor(F.col("at") / SPAN))
    inside = Window.partitionBy("conv_id", "span").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = df.groupBy("conv_id", "span").agg(*(total(c).alias(c) for c in columns)).select(
        "conv_id", "span", *(total(c).over(earlier).alias(f"{n}_carry") for c, n in columns.items()))
    zero = F.lit(0).cast("long")
    return df.select("*", *(total(c).over(inside).alias(n) for c, n in columns.items())).join(
        spans.filter("span > 0"), ["conv_id", "span"], "left").withColumns(
        {n: join(F.coalesce(n, zero), F.coalesce(f"{n}_carry", zero)) for n in columns.values()}
    ).drop("at", "span", *(f"{n}_carry" for n in columns.values()))


def _xor(*values: Column) -> Column:
    out = values[0]
    for v in values[1:]:
        out = out.bitwiseXOR(v)
    return out


def _turns(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv_id, position from 0, k1, k2, words): two hashes of each turn and its position."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    slim = checkpointed(turns.filter(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
        *(F.xxhash64(F.lit(seed), *said).alias(k) for seed, k in enumerate(KEY)),
        F.size(words(said[1])).cast("long").alias("words")))
    order = [F.col("turn").asc_nulls_first(), *map(F.col, KEY)]
    position = F.col("position") - 1
    return positions_within(slim, "conv_id", order).select(
        "conv_id", position.alias("position"), "words",
        *(F.xxhash64(k, position).alias(k) for k in KEY))


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, first_turn, p1, p2, t1..t4): blocks of turns under the key of all turns before."""
    place = F.pmod("position", F.lit(WIDTH))
    parts = {f"{c}_{i}": F.max(F.when(place == i, F.col(c))) for i in range(WIDTH) for c in (*KEY, "words")}
    blocks = turns.groupBy("conv_id", (F.col("position") - place).alias("first_turn")).agg(
        *(v.alias(n) for n, v in parts.items()), *(F.bit_xor(k).alias(f"all_{k}") for k in KEY))
    blocks = _before(blocks, F.col("first_turn") / WIDTH, F.bit_xor, _xor, {"all_k1": "p1", "all_k2": "p2"})
    blocks = blocks.select("conv_id", "first_turn", "p1", "p2", *(
        F.when(F.col(f"k1_{i}").isNotNull(), F.struct(*(F.col(f"{c}_{i}").alias(c) for c in (*KEY, "words"))))
        .alias(f"t{i + 1}") for i in range(WIDTH)))
    silent = conversations.join(turns.select("conv_id").distinct(), "conv_id", "left_anti").select(
        "conv_id", *(F.lit(0).cast(blocks.schema[c].dataType).alias(c) for c in ("first_turn", "p1", "p2")),
        *(F.lit(None).cast(blocks.schema[f"t{i + 1}"].dataType).alias(f"t{i + 1}") for i in range(WIDTH)))
    return blocks.union(silent)


def _prefixes(blocks: DataFrame) -> DataFrame:
    """Each distinct prefix with its key, its parent's key and its members' sums."""
    rolled = blocks.sparkSession.sql(PREFIXES, blocks=blocks)
    path = F.filter(F.array(*(f"t{i + 1}" for i in range(WIDTH))), lambda t: t.isNotNull())
    # A conversation that has ended shows up again at the levels after its end.
    real = (F.size(path) == F.col("level")) & ((F.col("level") > 0) | (F.col("first_turn") == 0))
    last = F.try_element_at(path, F.lit(-1))

    def key(k: str, base: str) -> Column:
        return F.aggregate(path, F.col(base), lambda a, t: a.bitwiseXOR(t[k]))

    nodes = rolled.filter(real).select(
        "conv_id", "n_convs", "gain", "n_leaves", (F.col("first_turn") + F.col("level")).alias("depth"),
        F.coalesce(last["words"], F.lit(0)).alias("words"), last.alias("last"),
        key("k1", "p1").alias("k1"), key("k2", "p2").alias("k2"))
    return nodes.select("*", *(F.col(k).bitwiseXOR(F.col("last")[k]).alias(f"parent_{k}") for k in KEY)).drop("last")


def _end_digests(blocks: DataFrame) -> DataFrame:
    """(k1, k2, ends_sha256): a digest of the ascending ids of the conversations that end at a node.

    Ids are joined in short stretches first, so a task reads few rows even of a node
    where a large share of all conversations end, and holds one stretch at a time.
    """
    parts = [F.coalesce(F.col(f"t{i + 1}")[k], F.lit(0)) for k in KEY for i in range(WIDTH)]
    ends = blocks.groupBy("conv_id").agg(
        *(F.max_by(_xor(F.col(f"p{n + 1}"), *parts[n * WIDTH:(n + 1) * WIDTH]), "first_turn").alias(k)
          for n, k in enumerate(KEY)))
    stretches = ends.groupBy(*KEY, F.shiftright("conv_id", ENDS_PER_ROW_BITS).alias("stretch")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done: list[tuple] = []
            for k1, k2, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (k1, k2) == node:
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (k1, k2), hashlib.sha256(ids.encode())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                list(zip(*done)) or [[], [], []], (pa.int64(), pa.int64(), pa.string()))], names=[*KEY, "ends_sha256"])
        if node:
            yield pa.record_batch([[node[0]], [node[1]], [running.hexdigest()]], names=[*KEY, "ends_sha256"])

    return stretches.repartition(*KEY).sortWithinPartitions(*KEY, "stretch").select(*KEY, "ids").mapInArrow(
        digest, "k1 long, k2 long, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one on.

    ``conversations`` lists all ids where some may have no turns. Columns: conv_id (the
    smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens
    (words that members share with a smaller one, over the subtree) and ends_sha256.
    """
    ids = (turns if conversations is None else conversations).select(
        F.col(conv_id).cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
    blocks = checkpointed(_blocks(_turns(turns, conv_id, turn, role, text), ids))
    none = [F.lit(0).cast("long").alias(c) for c in ("gain", "leaves")]
    first = _prefixes(blocks.select("*", *none)).drop("gain", "n_leaves")
    children = first.filter("depth > 0").groupBy(*(F.col(f"parent_{k}").alias(k) for k in KEY)).agg(
        F.count("*").alias("n_children"))
    nodes = checkpointed(first.join(children, KEY, "left").fillna(0, ["n_children"]).withColumn(
        "gain", (F.col("n_convs") - 1) * F.col("words")))
    owned = nodes.groupBy("conv_id").agg(
        F.sum("gain").alias("gain"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    sums = _prefixes(blocks.join(owned, "conv_id", "left").fillna(0, ["gain", "leaves"])).select(
        *KEY, F.col("gain").alias("all_gain"), "n_leaves")
    nodes = _before(nodes, F.col("depth"), F.sum, lambda a, b: a + b, {"gain": "above"})
    parents = nodes.select(*(F.col(k).alias(f"parent_{k}") for k in KEY), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, [f"parent_{k}" for k in KEY], "left").join(sums, KEY)
            .join(_end_digests(blocks), KEY, "left").select(
        "conv_id", F.col("depth").cast("long"),
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", (F.col("all_gain") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
