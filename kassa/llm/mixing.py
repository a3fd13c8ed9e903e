"""Mixing text sources to target weights, in blocks of a fixed number of words.

The documents of a source stand in a row and are cut into blocks. An output shard draws how many
of its blocks come from each source (a multinomial draw in proportion to the targets). The
n-th block drawn from a source is the n-th of a pseudorandom permutation of its block numbers,
so every block is used once before any is used again. Block numbers are joined to the
documents they cover. Everything is computed from row contents and numbers: reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.exact_dedup import WHITE_SPACE
from kassa.session import cut_lineage
from kassa.sources.tables import table_path

WORD = WHITE_SPACE.replace("[", "[^", 1)
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
#: Rounds of the permutation; each pairs up the numbers anew and swaps about half of the pairs.
ROUNDS = 16
#: Equal parts of the range that shares of the sources are drawn from, to look a draw up by equality.
CELLS = 4096
#: Documents whose places in a source are added up by one task at a time.
RUN_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take of each source: source, sid, source_size, target.

    ``sizes`` has one row per source. Sources take the weights in turn, in order of code points,
    null last, and share ``share`` times all words. No target exceeds ``most`` times its source; what
    is cut off goes to the others by weight, until none is above.
    """
    by_name, by_room = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("room", "sid")
    before, rest, whole = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing), Window.partitionBy()
    numbered = sizes.withColumn("sid", F.row_number().over(by_name))
    weighed = numbered.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("sid") - 1, F.lit(len(weights))) + 1)).withColumn("top", F.col("source_size") * F.lit(most)).withColumn("room", F.col("top") / F.col("weight"))
    # Words per weight if the sources with less room are full: right for the first source it doesn't fill.
    level = (F.sum("source_size").over(whole) * F.lit(share) - F.coalesce(F.sum("top").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = weighed.withColumn("level", level)
    right = F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(whole)
    return levels.withColumn("target", F.least(F.col("top"), right * F.col("weight"))).select("source", "sid", "source_size", "target")


def _permuted(i: Column, n: Column, key: Column) -> Column:
    """Place of ``i`` in a pseudorandom permutation of 0 .. n-1, by rounds of swapping pairs or not."""

    def swapped(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), n) - x, n)
        return F.when(F.xxhash64(F.greatest(x, partner), key, r).bitwiseAND(F.lit(1)) == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), i, swapped)


def draw_blocks(spark: SparkSession, targets: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """The blocks of each output shard: shard, sid, block, turn (0 the first time a block is used).

    Over all shards a source gets its target to the nearest block: what chance gave it beyond that
    goes to the sources it gave too little.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.coalesce(F.round(blocks * F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)).cast("long")
    upto = F.sum("quota").over(Window.orderBy("sid"))
    quotas = targets.select("sid", blocks.alias("blocks"), quota.alias("quota")).filter("quota > 0").withColumn("end", upto)
    total = quotas.agg(F.max("end")).first()[0] or 0
    shards, cell = -(-total // shard_blocks), max(1, -(-total // CELLS))

    draws = spark.range(total).select(F.expr(f"id div {shard_blocks}").alias("shard"), F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(max(total, 1))).alias("at")).withColumn("cell", F.expr(f"at div {cell}"))
    parts = quotas.withColumn("begin", F.col("end") - F.col("quota")).withColumn("cell", F.explode(F.expr(f"sequence(begin div {cell}, (end - 1) div {cell})")))
    counts = draws.join(parts, "cell").filter("at >= begin AND at < end").groupBy("shard", "sid", "blocks", "quota").agg(F.count(F.lit(1)).alias("n"))
    first = F.sum("n").over(Window.partitionBy("sid").orderBy("shard")) - F.col("n")
    # A few rows of counts become many blocks: spread them first.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = counts.withColumn("first", first).filter("first < quota").repartition(tasks, "shard", "sid").withColumn("turn_no", F.explode(F.expr("sequence(first, least(first + n, quota) - 1)")))
    drawn = quotas.join(counts.groupBy("sid").agg(F.sum("n").alias("n")), "sid", "left").fillna(0, ["n"]).filter("n < quota")
    added = drawn.withColumn("turn_no", F.explode(F.expr("sequence(n, quota - 1)"))).withColumn("shard", F.pmod(F.xxhash64("sid", "turn_no"), F.lit(max(shards, 1))))
    slots = kept.select("shard", "sid", "blocks", "turn_no").union(added.select("shard", "sid", "blocks", "turn_no"))
    turned = slots.withColumn("turn", F.expr("turn_no div blocks")).withColumn("key", F.xxhash64("sid", "turn"))
    return turned.select("shard", "sid", _permuted(F.expr("turn_no % blocks"), F.col("blocks"), F.col("key")).alias("block"), "turn")


def place_documents(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``docs`` (name, source, size, and any more) with sid, source_size, target and ``begin``: words of the source before it.

    Places are added up over runs of documents first, so that a source of any size is spread over tasks.
    """
    runs = docs.count() // RUN_ROWS + 1
    placed = docs.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = placed.withColumn("run", F.pmod(F.xxhash64("name"), F.lit(runs)))
    sums = placed.groupBy("sid", "run").agg(F.sum("size").alias("run_size"))
    before = F.sum("run_size").over(Window.partitionBy("sid").orderBy("run")) - F.col("run_size")
    inside = F.sum("size").over(Window.partitionBy("sid", "run").orderBy("name", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    return placed.withColumn("inside", inside).join(sums.select("sid", "run", before.alias("before")), ["sid", "run"]).withColumn("begin", F.col("before") + F.col("inside")).drop("inside", "before", "run")


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix documents (name, source, size in words, and any more columns) to the targets of their sources.

    Returns the placed documents, and the spans of the mix: shard, sid, block, turn, begin and size of
    the document, ``first`` (its first word in the block, from 0) and ``words``. Without words there are none.
    """
    spark = docs.sparkSession
    docs = cut_lineage(docs)
    targets = cut_lineage(source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size"))))
    placed = cut_lineage(place_documents(docs, targets))
    cut = placed.filter("size > 0").select("sid", "begin", "size", F.explode(F.expr(f"sequence(begin div {block_words}, (begin + size - 1) div {block_words})")).alias("block"))
    first = F.greatest(F.col("block") * block_words - F.col("begin"), F.lit(0))
    last = F.least((F.col("block") + 1) * block_words - F.col("begin"), F.col("size"))
    spans = cut.withColumn("first", first).withColumn("words", last - F.col("first"))
    # A few rows of counts unfold into these blocks, so they look small enough to broadcast at any size; they grow with the text.
    return placed, draw_blocks(spark, targets, block_words).hint("merge").join(spans, ["sid", "block"])


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed_document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, beside its size and its source's size and target."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    placed, spans = mix_sources(docs.select(F.col("doc_id").alias("name"), "source", word_count(F.col("text")).alias("size")))
    # Documents with words differ in their place, also where ids repeat.
    taken = spans.groupBy("sid", "begin", "size").agg(F.sum("words").alias("taken"))
    return placed.join(taken, ["sid", "begin", "size"], "left").select(F.col("name").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mix_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix as rows like those of ``df``: a document once for each time words of it are used, with those words.

    A document used whole keeps its text as it is; of others the blocks taken remain, words joined by
    a space. Rows equal in id, source and text count as one.
    """
    rows = df.withColumn("_text_key", F.xxhash64(text_col)).dropDuplicates([id_col, source_col, "_text_key"])
    light = df.select(F.col(id_col).alias("name"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text_key"), word_count(F.col(text_col)).alias("size")).distinct()
    placed, spans = mix_sources(light)
    used = spans.groupBy("sid", "begin", "size", "turn").agg(F.sum("words").alias("_words"), F.array_sort(F.collect_list(F.struct("first", "words"))).alias("_spans"))
    named = used.join(placed, ["sid", "begin", "size"]).select(F.col("name").alias("_name"), F.col("source").alias("_from"), F.col("text_key").alias("_key"), F.col("size").alias("_size"), "_words", "_spans")
    joined = rows.join(named, F.col(id_col).eqNullSafe(F.col("_name")) & F.col(source_col).eqNullSafe(F.col("_from")) & (F.col("_text_key") == F.col("_key")))
    words = F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0))
    parts = F.flatten(F.transform("_spans", lambda s: F.slice(F.col("_taken"), s["first"].cast("int") + 1, s["words"].cast("int"))))
    whole = F.col("_words") == F.col("_size")
    cut = joined.withColumn("_taken", F.when(~whole, words)).withColumn("_out", F.when(whole, F.col(text_col)).otherwise(F.array_join(parts, " ")))
    return cut.select(*[F.col("_out").alias(c) if c == text_col else F.col(c) for c in df.columns])
