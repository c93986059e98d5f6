"""The trie of conversations' common beginnings.

A node is a distinct sequence of first turns; its members are the conversations that begin
with it. Each prefix has a digest that follows from the one before it, so no text is
compared or sent along. Most prefixes belong to one conversation only. A count-min sketch
of all digests proves that: where the estimate is one, the node is complete as it is, and
with it the rest of that conversation. Only digests that may be shared are grouped exactly.

The sketch has a fixed size, whatever the table's; if it fills up, more prefixes are grouped
that need not be, and the result stays the same.

What lies below a node is summed over its members, without walking the tree: every node is
counted by its smallest member, and a conversation that is the smallest of one node is so of
all its deeper ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshot.llm import texts
from lakeshot.operators.positions import with_positions

#: Counters in each row of the sketch (a power of two), and its rows; a counter takes one bit once merged.
#: A slice of counters is merged at once.
COUNTERS = 1 << 25
ROWS = 2
SLICE = 1 << 16
#: Turns of a conversation that are numbered together; longer ones are spread over tasks.
STRETCH = 4096
#: Characters of joined ids in one row.
PIECE_CHARS = 1 << 20
NOTHING = hashlib.sha256().hexdigest()

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row per conversation and depth: two digests of its first turns and of those before the last, and sizes in code points."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    rows = with_positions(rows, "conv_id", ["turn", "role", "text"], "place").withColumn("depth", F.col("place") + 1)
    terms = [F.xxhash64(F.lit(k), "depth", "role", "text").alias(f"term_{k}") for k in (0, 1)]
    rows = rows.select("conv_id", "depth", F.floor(F.col("place") / STRETCH).alias("stretch"), F.length("text").cast("long").alias("size"), *terms)
    totals = [F.bit_xor("term_0").alias("xor_0"), F.bit_xor("term_1").alias("xor_1"), F.sum("size").alias("chars"), F.max("depth").alias("deepest")]
    stretches = rows.groupBy("conv_id", "stretch").agg(*totals)
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = [F.coalesce(f(c).over(before), F.lit(0)).alias(f"before_{c}") for f, c in ((F.bit_xor, "xor_0"), (F.bit_xor, "xor_1"), (F.sum, "chars"))]
    stretches = stretches.select("conv_id", "stretch", *sum_before, F.sum("chars").over(whole).alias("conv_chars"), F.max("deepest").over(whole).alias("n_turns"))
    own = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    running = [F.bit_xor(f"term_{k}").over(own).alias(f"run_{k}") for k in (0, 1)]
    rows = rows.select("*", *running, F.sum("size").over(own).alias("run_chars")).join(stretches, ["conv_id", "stretch"])
    digest = [F.col(f"run_{k}").bitwiseXOR(F.col(f"before_xor_{k}")) for k in (0, 1)]
    return rows.select(
        "conv_id", "depth", "n_turns", "size", "conv_chars", *[d.alias(f"key_{k}") for k, d in enumerate(digest)],
        *[d.bitwiseXOR(F.col(f"term_{k}")).alias(f"parent_{k}") for k, d in enumerate(digest)],
        (F.col("before_chars") + F.col("run_chars") - F.col("size")).alias("chars_before"),
    )


def _cells(keys: np.ndarray, row: int, counters: int) -> np.ndarray:
    return (texts.mix(keys.view(np.uint64) + np.uint64(row)) & np.uint64(counters - 1)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """The counters that a batch raises, by slice: those raised once and more than once."""
    width = min(SLICE, counters)
    for batch in batches:
        keys, slices, once, more = batch.column(0).to_numpy(), [], [], []
        for row in range(ROWS if len(keys) else 0):
            cells, counts = np.unique(_cells(keys, row, counters), return_counts=True)
            cut = np.flatnonzero(np.diff(cells // width, prepend=-1)).tolist()
            for a, b in zip(cut, [*cut[1:], len(cells)]):
                slices.append(row * (counters // width) + int(cells[a]) // width)
                places, several = (cells[a:b] % width).astype(np.int32), counts[a:b] > 1
                once.append(places[~several])
                more.append(places[several])
        lists = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(once, lists), pa.array(more, lists)], names=["slice", "once", "more"])


def _merged(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by slice: one bit per counter of each, set where it is above one."""
    current, seen, several = None, None, None
    done = lambda: pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(several).tobytes()], pa.binary())], names=["slice", "bits"])
    for batch in batches:
        for number, once, more in zip(*(batch.column(k) for k in range(3))):
            if number.as_py() != current:
                if current is not None:
                    yield done()
                current, seen, several = number.as_py(), np.zeros(width, dtype=bool), np.zeros(width, dtype=bool)
            once, more = once.values.to_numpy(), more.values.to_numpy()
            several[more] = True
            several[once] |= seen[once]
            seen[once] = True
            seen[more] = True
    if current is not None:
        yield done()


def _sketch(prefixes: DataFrame, counters: int) -> np.ndarray:
    """Which counters of each row are above one, as bits."""
    width = min(SLICE, counters)
    raised = prefixes.select("key_0").mapInArrow(lambda b: _counted(b, counters), "slice int, once array<int>, more array<int>")
    slices = raised.repartition("slice").sortWithinPartitions("slice").mapInArrow(lambda b: _merged(b, width), "slice int, bits binary")
    bits = np.zeros((ROWS * counters // width, width // 8), dtype=np.uint8)
    for number, found in slices.toLocalIterator():
        bits[number] = np.frombuffer(found, dtype=np.uint8)
    return bits.reshape(ROWS, -1)


def _screen(spark: SparkSession, prefixes: DataFrame, counters: int):
    """A column function: whether a digest may belong to several conversations."""
    sketch = spark.sparkContext.broadcast(_sketch(prefixes, counters))

    @F.pandas_udf("boolean")
    def shared(keys: pd.Series) -> pd.Series:
        keys, found = keys.to_numpy(np.int64), True
        for row in range(ROWS):
            cells = _cells(keys, row, counters)
            found = found & ((sketch.value[row][cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1).astype(bool)
        return pd.Series(found)

    return shared


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring ids of one node as comma-joined pieces."""
    for batch in batches:
        a, b, ids = (batch.column(k).to_numpy() for k in range(3))
        if len(ids):
            fresh = np.ones(len(ids), dtype=bool)
            fresh[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            step = PIECE_CHARS // 20
            cut = [k for x, y in zip(np.flatnonzero(fresh).tolist(), [*np.flatnonzero(fresh)[1:].tolist(), len(ids)]) for k in range(x, y, step)]
            pieces = [",".join(map(str, ids[x:y].tolist())) for x, y in zip(cut, [*cut[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays([pa.array(a[cut]), pa.array(b[cut]), pa.array(ids[cut]), pa.array(pieces)], names=["key_0", "key_1", "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces come sorted by node and first id: one digest per node."""
    node, digest = None, None
    names = ["key_0", "key_1", "ends_sha256"]
    for batch in batches:
        out = []
        for a, b, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            if (a, b) != node:
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.as_py().encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], names=names)


def _ends(members: DataFrame) -> DataFrame:
    """Digest of the ascending, comma-joined conv_ids of each node (key_0, key_1).

    A digest reads its ids one after the other; they are joined to long pieces before,
    in parallel, so that a node of very many members is no more than a few rows there."""
    order = ["key_0", "key_1", "conv_id"]
    pieces = members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_joined_ids, "key_0 long, key_1 long, first long, ids string")
    pieces = pieces.repartition("key_0", "key_1").sortWithinPartitions("key_0", "key_1", "first").select("key_0", "key_1", "ids")
    return pieces.mapInArrow(_hashed_ids, "key_0 long, key_1 long, ends_sha256 string")


def _one_end() -> Column:
    return F.when(F.col("depth") == F.col("n_turns"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(F.lit(NOTHING))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, counters: int = COUNTERS) -> DataFrame:
    """Every distinct beginning of the conversations, with what it would save to keep it once.

    ``turns`` has conv_id (long), turn, role and text; other columns are ignored.
    ``conversations`` (conv_id) may name conversations without turns, too. ``counters`` is
    the size of each row of the sketch, a power of two from 8. Returns a row per node:

    - conv_id: its smallest member; depth: its number of turns; parent_conv_id: the smallest
      member of the node without the last turn (null for the root, which has no turns);
    - n_convs: members; n_children: nodes with one more turn; n_leaves: nodes without
      children in its subtree, which includes the node;
    - saved_tokens: summed over its subtree, the code points of each node's last text times
      its members but one;
    - ends_sha256: SHA-256 of the ascending, comma-joined conv_ids of those that end here.

    Turns are ordered by turn (null first), then role and text; repeated rows are turns of
    their own. A null role or text is empty. Rows without conv_id are left out. Without any
    conversation there is no node.
    """
    spark = turns.sparkSession
    prefixes = _prefixes(turns).checkpoint()
    shared = _screen(spark, prefixes, counters)
    marked = prefixes.withColumn("shared", shared("key_0")).withColumn("below_shared", (F.col("depth") == 1) | shared("parent_0")).checkpoint()
    tails, common = marked.where("NOT shared"), marked.where("shared")

    key = ["key_0", "key_1"]
    last = F.col("depth") == F.col("n_turns")
    groups = common.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.bool_and(last).alias("leaf"), F.bool_or(last).alias("ending"), F.bool_or("below_shared").alias("below_shared"),
        *[F.min(c).alias(c) for c in ("depth", "size", "chars_before", "parent_0", "parent_1")],
    ).checkpoint()

    # What each conversation counts as a node's smallest member: all from a certain depth on.
    counted = groups.select("conv_id", "chars_before", "leaf").union(tails.select("conv_id", "chars_before", last))
    counted = counted.groupBy("conv_id").agg(F.min("chars_before").alias("chars_shared"), F.bool_or("leaf").cast("long").alias("leaves"))
    everyone = marked.where("depth = 1").select("conv_id", "conv_chars").join(counted, "conv_id", "left")
    everyone = everyone.select("conv_id", F.coalesce("chars_shared", "conv_chars").alias("chars_shared"), F.coalesce("leaves", F.lit(0)).alias("leaves"))
    below = common.select("conv_id", "chars_before", *key).join(everyone, "conv_id").groupBy(*key).agg(
        F.sum("leaves").alias("n_leaves"), F.sum(F.greatest(F.col("chars_shared") - F.col("chars_before"), F.lit(0))).alias("saved_tokens")
    )

    # Nodes below a shared one look up their parent; all others have their own conversation above them.
    columns = ["conv_id", "depth", "below_shared", "parent_0", "parent_1"]
    above = groups.select(F.col("key_0").alias("parent_0"), F.col("key_1").alias("parent_1"), F.col("conv_id").alias("above"))
    children = groups.select(*columns).union(tails.select(*columns)).where("below_shared").groupBy("parent_0", "parent_1").agg(F.count(F.lit(1)).alias("n_children"))
    children = children.withColumnsRenamed({"parent_0": "key_0", "parent_1": "key_1"})
    node = ["conv_id", "depth", "parent_0", "parent_1", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = groups.join(below, key).join(children, key, "left").join(_ends(common.where(last)), key, "left")
    inner = inner.withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING)))
    single = tails.withColumn("n_convs", F.lit(1).cast("long")).withColumn("n_children", (~last).cast("long")).withColumn("n_leaves", F.lit(1).cast("long"))
    single = single.withColumn("saved_tokens", F.lit(0).cast("long")).withColumn("ends_sha256", _one_end())
    looked_up = inner.where("below_shared").select(*node).union(single.where("below_shared").select(*node)).join(above, ["parent_0", "parent_1"], "left")
    on_its_own = inner.where("NOT below_shared").select(*node).union(single.where("NOT below_shared").select(*node)).withColumn("above", F.col("conv_id"))

    # The root: all conversations, those without turns ending there.
    members = everyone
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct().join(everyone, "conv_id", "left_anti").checkpoint()
        members = everyone.unionByName(silent, allowMissingColumns=True)
    smallest, n_convs, leaves, saved = members.agg(F.min("conv_id"), F.count(F.lit(1)), F.sum("leaves"), F.sum("chars_shared")).first()
    if not n_convs:
        return spark.createDataFrame([], NODE)
    ending = None if conversations is None else _ends(silent.select(F.lit(0).cast("long").alias("key_0"), F.lit(0).cast("long").alias("key_1"), "conv_id")).first()
    branches = groups.where("depth = 1").count() + tails.where("depth = 1").count()
    root = (smallest, 0, None, n_convs, branches, max(leaves or 0, 1), saved or 0, ending["ends_sha256"] if ending else NOTHING)

    looked_up = looked_up.withColumn("above", F.when(F.col("depth") == 1, F.lit(smallest)).otherwise(F.col("above")))
    nodes = looked_up.unionByName(on_its_own).select("conv_id", "depth", F.col("above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return nodes.union(spark.createDataFrame([root], NODE))
