"""Mixing sources to target weights: how often each document is taken.

Every source gets a target number of words by its weight, at most `max_repeats` times what it
has. Its documents would each be taken target / size times, which is a fraction, so the
fractional parts are rounded by the pivotal method: two documents trade words, at random and
without bias, until one of them has a whole number; the other trades on with the next. A
source's words stay exactly as they were through every trade, so its total misses the target
only by the last fraction left, which goes to the nearest whole number: half a document at most.

Documents trade in groups of bounded size. What is left of each group trades on in groups of
groups, level by level, so no task ever holds a whole source.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.rows import addressed, free_name
from brasa.llm.tiles import whole_groups
from brasa.operators.keys import ordered_key
from brasa.session import materialize, read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
LEAF_ROWS = 512
FAN_IN = 64
SEED = 20
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Each source's rows, size, and target: its share of all words by weight.

    `sizes` has the columns source and size. Sources take the weights in turn, in code point
    order with null last. What exceeds `max_repeats` times a source's size is shared among the
    others by weight, again and again until no target exceeds it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    turns = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("source_id") - 1, F.lit(len(weights))).cast("int") + 1)
    ranked = ordered_key(totals, [F.col("source").asc_nulls_last()], "source_id")
    sources = materialize(ranked.select("*", turns.alias("weight"), (F.col("source_size") * max_repeats).alias("most")), "source_targets")
    # Words per unit of weight. It only rises as full sources leave, so the rounds end.
    level = -1.0
    while True:
        full = F.col("most") <= F.col("weight") * level
        state = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, F.col("most")).otherwise(0)).alias("full"),
                            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        new = (state["all"] - state["full"]) / state["open"] if state["open"] else level
        if new <= level:
            break
        level = new
    return sources.select("source_id", "source", "source_size", "source_rows",
                          F.least(F.col("most").cast("double"), F.col("weight") * level).alias("target"))


_MASK = (1 << 64) - 1


def _chance(a: int, b: int, level: int) -> float:
    """A number from 0 to 1 that the two documents and the level decide."""
    x = (a * 0x9E3779B97F4A7C15 + b + level) & _MASK
    x = ((x ^ x >> 30) * 0xBF58476D1CE4E5B9) & _MASK
    x = ((x ^ x >> 27) * 0x94D049BB133111EB) & _MASK
    return ((x ^ x >> 31) >> 11) / (1 << 53)


def trade(sizes: Sequence[int], parts: list[float], dice: Sequence[int], level: int, last: bool) -> None:
    """Round `parts`, chances between 0 and 1, in place; one may stay open unless this is the `last` level."""
    held = -1
    for i, part in enumerate(parts):
        if part <= 0 or part >= 1:
            continue
        if not sizes[i]:  # no words to trade
            parts[i] = float(_chance(dice[i], 0, level) < part)
            continue
        if held < 0:
            held = i
            continue
        a, b = parts[held] * sizes[held], part * sizes[i]
        up, down = min(sizes[held] - a, b), min(a, sizes[i] - b)
        # The expected change is nil: up * down / (up + down) - down * up / (up + down).
        if _chance(dice[held], dice[i], level) * (up + down) < down:
            a_whole, b_whole = up == sizes[held] - a, up == b
            parts[held], parts[i] = 1.0 if a_whole else (a + up) / sizes[held], 0.0 if b_whole else (b - up) / sizes[i]
        else:
            a_whole, b_whole = down == a, down == sizes[i] - b
            parts[held], parts[i] = 0.0 if a_whole else (a - down) / sizes[held], 1.0 if b_whole else (b + down) / sizes[i]
        if a_whole:
            held = -1 if b_whole else i
    if last and held >= 0:
        parts[held] = float(round(parts[held]))


def mix_sources(rows: DataFrame, keys: list[str], order: list[str], weights: Sequence[float] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, leaf_rows: int = LEAF_ROWS, seed: int = SEED) -> DataFrame:
    """How often to take each row: `keys`, size, source_size, target (its source's) and copies.

    `rows` has the columns source and size (words, not null) beside the keys. `order` names the
    keys that chance depends on, so that the same rows are taken however they are stored. Rows
    that are equal in all of them are interchangeable.
    """
    sized = materialize(rows.select(*keys, "source", "size"), "mix_sources")
    sources = materialize(source_targets(sized, weights, max_repeats), "mix_sources")
    leaves = F.greatest(F.ceil(F.col("source_rows") / leaf_rows), F.lit(1))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    joined = sized.withColumnRenamed("source", "from").join(
        sources, F.col("from").eqNullSafe(F.col("source"))).withColumn("dice", F.xxhash64(F.lit(seed), *order))
    fields = [*keys, "size", "source_size", "target", "source_id", "dice"]
    open_rows = joined.select(*fields, F.pmod(F.col("dice"), leaves).cast("bigint").alias("node"),
                              F.floor(rate).cast("int").alias("copies"), (rate - F.floor(rate)).alias("part"))
    most = sources.agg(F.max(leaves)).first()[0] or 1
    schema = open_rows.schema
    settled, level = [], 0
    while True:
        last = most <= 1

        def round_parts(batches: Iterator[pa.RecordBatch], level=level, last=last) -> Iterator[pa.RecordBatch]:
            for table, starts in whole_groups(batches, ["source_id", "node"]):
                sizes, dice, parts = (table.column(c).to_pylist() for c in ("size", "dice", "part"))
                for a, b in zip(starts, np.append(starts[1:], table.num_rows)):
                    group = parts[a:b]
                    trade(sizes[a:b], group, dice[a:b], level, last)
                    parts[a:b] = group
                where = table.schema.get_field_index("part")
                yield from table.set_column(where, table.schema.field(where), pa.array(parts, pa.float64())).to_batches()

        # Long documents first, so that a short one is left over.
        dealt = open_rows.repartition("source_id", "node").sortWithinPartitions(
            "source_id", "node", F.col("size").desc(), "dice")
        traded = materialize(dealt.mapInArrow(round_parts, schema), "mix_sources")
        if last:
            settled.append(traded)
            break
        still_open = (F.col("part") > 0) & (F.col("part") < 1)
        settled.append(traded.where(~still_open))
        open_rows = traded.where(still_open).withColumn("node", F.floor(F.col("node") / FAN_IN).cast("bigint"))
        most, level = -(-most // FAN_IN), level + 1
    mixed = settled[0]
    for more in settled[1:]:
        mixed = mixed.unionByName(more)
    return mixed.select(*keys, "size", "source_size", "target",
                        (F.col("copies") + F.col("part").cast("int")).alias("copies"))


def repeat_by_source(docs: DataFrame, text: str = "text", source: str = "source",
                     order: str = "doc_id") -> DataFrame:
    """`docs` mixed to the targets: each row as often as it is taken, rows taken 0 times gone."""
    rows, place = addressed(docs, "mix_sources")
    narrow = rows.select(*[F.col(c).alias(f"key_{i}") for i, c in enumerate(place)], F.col(order).alias("key_2"),
                         F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    mixed = mix_sources(narrow, ["key_0", "key_1", "key_2"], ["key_2", "size"]).where("copies > 0")
    copies = free_name(rows, "copies")
    taken = mixed.select(*[F.col(f"key_{i}").alias(c) for i, c in enumerate(place)], F.col("copies").alias(copies))
    joined = rows.join(taken, place)
    return joined.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, its source's size and target, and the words the mix takes of it."""
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(rows, ["doc_id"], ["doc_id", "size"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
