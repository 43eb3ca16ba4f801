"""Mix sources to target weights, in blocks of equal length.

Each source's documents are laid end to end and cut into blocks of ``BLOCK_WORDS`` words.  The mix
is a row of slots, divided into output shards, and each slot takes one block.  Slots are dealt to
sources by a pseudorandom order of all of them.  So each shard draws its source counts as from a
multinomial with the target weights, but the draws of all shards together meet the targets exactly
instead of by chance.  A source's slots walk through its blocks by pseudorandom permutations, a new
one for each pass: no block comes a second time before all came once.

Everything follows from hashes of positions, so reruns agree, and blocks meet their slots in one
join by index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tablelearn.llm.tables import stored
from tablelearn.llm.words import WORD_PATTERN, word_count

BLOCK_WORDS = 128
#: Blocks in one output shard.
SHARD_SLOTS = 8192
#: Times that a source is used at most.
MAX_PASSES = 3
#: Each source is laid out in so many independent parts.
LAYOUT_PARTS = 1024
#: Slots that one row expands to.
_RUN = 16_384
_ROUNDS = 16


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of 0 .. size - 1, evaluated at ``index``.

    In each round, an index and its mirror image around a random point trade places or don't, as a
    hash of the pair says.  That maps the range onto itself for every size.
    """
    def swap(x: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(turn, *seed), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, mirror), turn, *seed) > 0, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add each source's ``target`` to rows of (source, source_size, weight).

    The targets share the total size by weight.  None is above ``MAX_PASSES`` times its source's
    size; the rest of such a source's share goes to the others by weight.
    """
    cap = F.col("source_size") * MAX_PASSES
    everything, before = W.partitionBy(), W.orderBy(cap / F.col("weight"), "source")
    so_far = before.rowsBetween(W.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(so_far), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(so_far), F.lit(0))
    # in order of cap by weight, a source is full if its share of what the full ones before it leave is enough
    full = sizes.withColumn("__full", cap * weights <= left * F.col("weight"))
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("__full"), cap).otherwise(0)).over(everything)
    share = F.col("weight") / F.sum(F.when(F.col("__full"), 0).otherwise(F.col("weight"))).over(everything)
    return full.withColumn("target", F.when(F.col("__full"), cap.cast("double")).otherwise(rest * share)).drop("__full")


def cycled_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Give sources the weights 1 to ``cycle``, repeating, in code point order with null last."""
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((rank - 1) % cycle + 1).cast("long"))


def laid_out(docs: DataFrame) -> DataFrame:
    """Add the position ``start`` of each document (doc_id, source, content, size) among its source's words.

    ``place`` tells apart documents that share an id, or have none, and start at the same word.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(LAYOUT_PARTS))
    before = W.rowsBetween(W.unboundedPreceding, -1)
    parts = docs.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words"))
    starts = parts.select(F.col("source").alias("__source"), F.col("part").alias("__part"), F.coalesce(
        F.sum("words").over(W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("__start"))
    own = W.partitionBy("source", "part").orderBy("doc_id", "size", "content")
    rows = docs.withColumn("part", part).withColumn("place", F.row_number().over(own)).withColumn(
        "start", F.coalesce(F.sum("size").over(own.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
    joined = rows.join(starts, F.col("source").eqNullSafe(F.col("__source")) & (F.col("part") == F.col("__part")))
    return joined.withColumn("start", F.col("start") + F.col("__start")).drop("part", "__source", "__part", "__start")


def drawn_slots(targets: DataFrame) -> DataFrame:
    """The slots of the mix: ``shard``, ``slot`` in it, ``source``, ``block`` and ``turn`` of its use."""
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    wanted = F.round(blocks * F.col("target") / F.col("source_size")).cast("long")
    sources = targets.where("source_size > 0").select("source", blocks.alias("blocks"), wanted.alias("slots")).where("slots > 0")
    order = W.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("first", F.sum("slots").over(order) - F.col("slots")).withColumn(
        "total", F.sum("slots").over(W.partitionBy()))
    runs = sources.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(_RUN).cast("long"))))
    # by number, as adaptive execution would merge these few small rows into one task
    spread = runs.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "first", "run")
    each = spread.withColumn("k", F.explode(F.sequence("run", F.least(F.col("run") + _RUN, F.col("slots")) - 1)))
    turn = F.floor(F.col("k") / F.col("blocks"))
    at = permuted(F.col("first") + F.col("k"), F.col("total"), F.lit("slots"))
    return each.select(F.floor(at / SHARD_SLOTS).alias("shard"), (at % SHARD_SLOTS).cast("int").alias("slot"), "source",
                       permuted(F.col("k") % F.col("blocks"), F.col("blocks"), F.col("source"), turn).alias("block"),
                       turn.cast("int").alias("turn"))


def document_pieces(placed: DataFrame) -> DataFrame:
    """The part of each document (with ``start`` and ``size``) in each ``block``: ``first_word``, ``n_words``.

    An empty document keeps one row without a block.
    """
    end = F.col("start") + F.col("size")
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS)))
    rows = placed.withColumn("block", F.explode_outer(blocks))
    first = F.greatest(F.col("block") * BLOCK_WORDS, F.col("start"))
    last = F.least((F.col("block") + 1) * BLOCK_WORDS, end)
    return rows.withColumn("first_word", first - F.col("start")).withColumn("n_words", last - first)


def _content() -> Column:
    """Tells apart documents that share an id or have none."""
    return F.xxhash64("source", "text")


def _mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pieces of all documents with their source's size and target, and the slots."""
    sized = stored(docs.select("doc_id", "source", _content().alias("content"), word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(cycled_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    named = targets.select(F.col("source").alias("__source"), "source_size", "target")
    placed = laid_out(sized).join(named, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    return document_pieces(placed), drawn_slots(targets)


def _at_block(slots: DataFrame) -> tuple[DataFrame, Column]:
    # slots grow out of a few rows, so the planner takes them for small and would broadcast them
    renamed = slots.withColumnsRenamed({"source": "__source", "block": "__block"}).hint("merge")
    return renamed, F.col("source").eqNullSafe(F.col("__source")) & (F.col("block") == F.col("__block"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents' texts as the mix takes them, with the columns of ``docs``.

    ``docs`` has doc_id, text and source; rows that share all three are copies.  A document has a
    row for each pass that takes words of it: its text if the pass takes all, else the taken runs of
    words, in order, joined by spaces.  Documents without words and those that no slot takes have
    none.  A column ``n_chars`` is counted anew.
    """
    pieces, slots = _mix(docs)
    slots, same_block = _at_block(slots)
    taken = (pieces.join(slots, same_block).groupBy("doc_id", "content", "place", "start", "size", "turn")
             .agg(F.sum("n_words").alias("__taken"), F.array_sort(F.collect_list(F.struct("first_word", "n_words"))).alias("__runs"))
             .select(F.col("doc_id").alias("__id"), F.col("content").alias("__same"), F.col("size").alias("__size"), "__taken", "__runs"))
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0))
    parts = F.flatten(F.transform("__runs", lambda r: F.slice(words, r["first_word"].cast("int") + 1, r["n_words"].cast("int"))))
    text = F.when(F.col("__taken") == F.col("__size"), F.col("text")).otherwise(F.array_join(parts, " "))
    once = docs.withColumn("__content", _content()).dropDuplicates(["doc_id", "__content"])
    rows = once.join(taken, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__content") == F.col("__same"))).withColumn("text", text)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted, beside its source's target."""
    pieces, slots = _mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    slots, same_block = _at_block(slots.groupBy("source", "block").count())
    taken = F.coalesce(F.sum(F.col("n_words") * F.col("count")), F.lit(0))
    return (pieces.join(slots, same_block, "left").groupBy("doc_id", "source", "content", "place", "start", "size", "source_size", "target")
            .agg(taken.alias("taken")).select("doc_id", "size", "source_size", "target", "taken", "source"))
