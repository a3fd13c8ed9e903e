"""A trie of conversations that are put together from the beginning of one and the rest of another.

Turns have fingerprints that multiply: the fingerprint of a run of turns is the product of those of
its parts, an associative operation with an inverse. One pass over the sorted turns gives the product
of every beginning of a conversation. Those of a rebuilt conversation follow from two of them, the head
taken over and its own rest, so no rebuilt text is ever written out.

Equal products at equal depth are one node. Each of its members refers to its last stored turn by a SHA-256
digest, and these must agree: with the product, that fixes the product one turn earlier, and so on up to the root.

Sums over subtrees follow chains. The smallest member of a node is also the smallest of one of its
children or ends there, so each conversation names a single run of nodes. Chains hang on one another in few
levels, and each round of adding up doubles the levels covered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from kassa.llm.mixing import word_count
from kassa.operators.windows import running_sum
from kassa.session import cut_lineage, fresh_location
from kassa.sources.tables import table_path

#: Products are numbers below this prime; a run of n turns carries BASE to the power of n.
PRIME, BASE = 2**127 - 1, 0x2545F4914F6CDD1D9E3779B97F4A7C15
ROOT = bytes(16)


def product(first: bytes | None, second: bytes | None, turns: int) -> bytes:
    """Fingerprint of two runs in a row; ``turns`` is the length of the second. Null stands for no turns."""
    value = int.from_bytes(first or ROOT) * pow(BASE, turns, PRIME) + int.from_bytes(second or ROOT)
    return (value % PRIME).to_bytes(16)


def rest(whole: bytes, first: bytes | None, turns: int) -> bytes:
    """Fingerprint of the last ``turns`` turns of a run, from those of the run and of what comes before them."""
    value = int.from_bytes(whole) - int.from_bytes(first or ROOT) * pow(BASE, turns, PRIME)
    return (value % PRIME).to_bytes(16)


@F.pandas_udf(BinaryType())
def _continued(first: pd.Series, second: pd.Series, turns: pd.Series) -> pd.Series:
    return pd.Series([product(a, b, n) for a, b, n in zip(first, second, turns.tolist())])


@F.pandas_udf(BinaryType())
def _rebased(whole: pd.Series, own_head: pd.Series, new_head: pd.Series, turns: pd.Series) -> pd.Series:
    return pd.Series([product(new, rest(w, own, n), n) for w, own, new, n in zip(whole, own_head, new_head, turns.tolist())])


@F.pandas_udf(BinaryType())
def _without_last(whole: pd.Series, turn: pd.Series) -> pd.Series:
    inverse = pow(BASE, -1, PRIME)
    return pd.Series([((int.from_bytes(w) - int.from_bytes(t)) * inverse % PRIME).to_bytes(16) for w, t in zip(whole, turn)])


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Position and product of each turn within its conversation, as far as this partition holds it."""
    part, now, position, value = TaskContext.get().partitionId(), None, 0, 0
    for batch in batches:
        positions, values = [], []
        for conv, turn in zip(batch["conv"].to_pylist(), batch["turn"].to_pylist()):
            if conv != now:
                now, position, value = conv, 0, 0
            position, value = position + 1, (value * BASE + int.from_bytes(turn)) % PRIME
            positions.append(position)
            values.append(value.to_bytes(16))
        columns = [pa.array([part] * batch.num_rows, pa.int32()), batch["conv"], pa.array(positions, pa.int64()), pa.array(values, pa.binary()), batch["turn"], batch["words"]]
        yield pa.RecordBatch.from_arrays(columns, ["part", "conv", "position", "value", "turn", "words"])


def beginnings(turns: DataFrame, order: list[str]) -> DataFrame:
    """conv, position, value (product of the turns up to here), turn and words of each turn.

    ``turns`` has conv, turn (16 bytes), words and the columns to order by. A long conversation is spread over
    tasks, whose products are then put one behind the other.
    """
    spark = turns.sparkSession
    conv = turns.schema["conv"].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = turns.repartitionByRange(parts, "conv", *order).sortWithinPartitions("conv", *order).select("conv", "turn", "words")
    where = fresh_location(spark, "turn-products")
    ordered.mapInArrow(_products, f"part int, conv {conv}, position bigint, value binary, turn binary, words bigint").write.parquet(where)
    stored = spark.read.parquet(where)
    # Two conversations a task at most go on in another, so this list is as short as that of tasks.
    split = stored.groupBy("conv").agg(F.min("part").alias("a"), F.max("part").alias("b")).filter("a < b").select("conv")
    pieces = stored.join(F.broadcast(split), "conv").groupBy("conv", "part").agg(F.max("position").alias("n"), F.max_by("value", "position").alias("value"))
    carried, at = [], None
    for piece in pieces.orderBy("conv", "part").toLocalIterator():
        if piece.conv != at:
            at, before, value = piece.conv, 0, ROOT
        else:
            carried.append((piece.conv, piece.part, before, value))
        before, value = before + piece.n, product(value, bytes(piece.value), piece.n)
    if not carried:
        return stored.drop("part")
    offsets = spark.createDataFrame(carried, f"conv {conv}, part int, before bigint, carried binary")
    joined = stored.join(F.broadcast(offsets), ["conv", "part"], "left")
    moved = joined.filter("before IS NOT NULL").withColumn("value", _continued("carried", "value", "position")).withColumn("position", F.col("position") + F.col("before"))
    return joined.filter("before IS NULL").unionByName(moved).drop("part", "before", "carried")


def rebuilt_beginnings(turns: DataFrame, recipes: DataFrame) -> DataFrame:
    """conv, depth, value, turn and words of each turn of the rebuilt conversations.

    ``recipes`` (conv, base, head) say that ``conv`` starts with the first ``head`` turns of ``base`` and goes on with its
    own turns after its first ``head``. ``turns`` are ``beginnings``.
    """
    most = recipes.agg(F.max("head")).first()[0] or 0
    first = cut_lineage(turns.filter(F.col("position") <= most))
    heads = recipes.join(first.withColumnRenamed("conv", "base"), "base").filter("position <= head").select("conv", F.col("position").alias("depth"), "value", "turn", "words")
    taken = heads.groupBy("conv").agg(F.max("depth").alias("taken"), F.max_by("value", "depth").alias("new_head"))
    skipped = recipes.join(first, "conv").filter("position = head").select("conv", F.col("value").alias("own_head"))
    joints = recipes.select("conv", "head").join(taken, "conv", "left").join(skipped, "conv", "left").fillna(0, ["taken"])
    own = turns.join(joints, "conv").filter("position > head").withColumn("n", F.col("position") - F.col("head"))
    own = own.select("conv", (F.col("taken") + F.col("n")).alias("depth"), _rebased("value", "own_head", "new_head", "n").alias("value"), "turn", "words")
    return heads.unionByName(own)


def verified_nodes(rebuilt: DataFrame) -> DataFrame:
    """One row per depth and value, with its members, smallest member, last turn and words; fails if members differ in their last turn."""
    agree = F.min("turn") == F.max("turn")
    members = F.when(agree, F.count(F.lit(1))).otherwise(F.raise_error(F.lit("different turns have one fingerprint; choose another BASE")).cast("bigint"))
    return rebuilt.groupBy("depth", "value").agg(members.alias("n_convs"), F.min("conv").alias("conv_id"), F.min("turn").alias("turn"), F.first("words").alias("words"))


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Nodes with leaves and saved summed over their subtrees. Nodes have conv_id, depth, parent_conv_id, leaves and saved."""
    hung = nodes.filter("parent_conv_id IS NULL OR parent_conv_id != conv_id").select("conv_id", F.col("parent_conv_id").alias("up"), (F.col("depth") - 1).alias("up_depth"))
    chains = nodes.groupBy("conv_id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    hung = cut_lineage(hung.join(chains, "conv_id"))
    totals = hung.select("conv_id", "up", "leaves", "saved")
    while not totals.filter("up IS NOT NULL").isEmpty():
        below = totals.filter("up IS NOT NULL").groupBy(F.col("up").alias("conv_id")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        above = totals.select(F.col("conv_id").alias("up"), F.col("up").alias("next"))
        stepped = totals.join(below, "conv_id", "left").join(above, "up", "left").fillna(0, ["more_leaves", "more_saved"])
        totals = cut_lineage(stepped.select("conv_id", F.col("next").alias("up"), (F.col("leaves") + F.col("more_leaves")).alias("leaves"), (F.col("saved") + F.col("more_saved")).alias("saved")))
    joints = hung.filter("up IS NOT NULL").select("conv_id", "up", "up_depth").join(totals.drop("up"), "conv_id")
    joints = joints.groupBy(F.col("up").alias("conv_id"), F.col("up_depth").alias("depth")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    own = nodes.join(joints, ["conv_id", "depth"], "left").fillna(0, ["more_leaves", "more_saved"]).withColumn("rising", -F.col("depth"))
    own = own.withColumn("leaves", F.col("leaves") + F.col("more_leaves")).withColumn("saved", F.col("saved") + F.col("more_saved"))
    for column in ("leaves", "saved"):
        own = running_sum(own, ("conv_id",), "rising", column, f"_{column}").drop(column).withColumnRenamed(f"_{column}", column)
    return own.drop("rising", "more_leaves", "more_saved")


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each (depth, value), which come sorted; no list is held."""

    def row(key: tuple, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"depth": key[0], "value": key[1], "ends_sha256": digest.hexdigest()}], pa.schema({"depth": pa.int64(), "value": pa.binary(), "ends_sha256": pa.string()}))

    now, digest, done = None, None, []
    for batch in batches:
        for depth, value, conv in zip(*(batch[c].to_pylist() for c in ("depth", "value", "conv"))):
            if (depth, value) != now:
                if now:
                    done.append(row(now, digest))
                now, digest = (depth, value), hashlib.sha256(str(conv).encode())
            else:
                digest.update(f",{conv}".encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            done = []
    if now:
        yield row(now, digest)


def prefix_trie(df: DataFrame, recipes: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The trie of the rebuilt conversations, one row per node.

    Columns: conv_id (smallest member), depth, parent_conv_id (the parent's conv_id, null for the root), n_convs (members),
    n_children, n_leaves (childless nodes in the subtree), saved_tokens (words that need not be processed again when every node
    of the subtree is processed once), ends_sha256 (digest of the ids of members that end here, ascending).

    Turns are ordered by number, then role and text; a null number comes first. Null roles and texts count as empty, repeated
    turns count each time, and rows without a conversation are left out. Of several recipes for one conversation the least
    holds. A base that doesn't exist gives no turns. Without recipes there are no nodes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = df.filter(F.col(conv_col).isNotNull()).select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("number"), role.alias("role"), text.alias("text"))
    # The role's length keeps ("a", "bc") and ("ab", "c") apart.
    digest = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256), 1, 32))
    turns = beginnings(rows.withColumn("turn", digest).withColumn("words", word_count(F.col("text"))), ["number", "role", "text"])
    recipes = cut_lineage(recipes.filter("conv IS NOT NULL").groupBy("conv").agg(F.min(F.struct("base", "head")).alias("r")).select("conv", "r.*"))

    where = fresh_location(df.sparkSession, "rebuilt-turns")
    rebuilt_beginnings(turns, recipes).write.parquet(where)
    rebuilt = df.sparkSession.read.parquet(where)
    found = verified_nodes(rebuilt).withColumn("before", _without_last("value", "turn")).drop("turn")
    root = recipes.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv_id")).filter("n_convs > 0")
    root = root.select(F.lit(0).cast("bigint").alias("depth"), F.lit(ROOT).alias("value"), "n_convs", "conv_id", F.lit(0).cast("bigint").alias("words"), F.lit(None).cast("binary").alias("before"))
    nodes = cut_lineage(found.unionByName(root))

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("value").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before").alias("value")).agg(F.count(F.lit(1)).alias("n_children"))
    last = rebuilt.groupBy("conv").agg(F.max("depth").alias("depth"), F.max_by("value", "depth").alias("value"))
    last = recipes.select("conv").join(last, "conv", "left").fillna(0, ["depth"]).withColumn("value", F.coalesce("value", F.lit(ROOT)))
    ends = last.repartition("depth", "value").sortWithinPartitions("depth", "value", "conv").mapInArrow(_hash_lists, "depth bigint, value binary, ends_sha256 string")
    placed = nodes.join(above, ["depth", "before"], "left").join(children, ["depth", "value"], "left").join(ends, ["depth", "value"], "left").fillna(0, ["n_children"])
    placed = placed.withColumn("leaves", (F.col("n_children") == 0).cast("bigint")).withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    placed = placed.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "leaves", "saved", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    summed = _subtree_sums(cut_lineage(placed))
    return summed.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), "ends_sha256")


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of conversations whose opening turns are replaced by those of the first conversation of their twenty."""
    turns = spark.read.parquet(table_path(data_dir, "conversations"))
    conv = F.col("conv_id")
    recipes = turns.select(conv.alias("conv"), (conv - F.pmod(conv, F.lit(20))).alias("base"), (F.crc32(conv.cast("string").cast("binary")) % 4).alias("head")).distinct()
    return prefix_trie(turns, recipes)
