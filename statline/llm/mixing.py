"""Mix sources to target weights by Pfair scheduling.

Each source is cut into blocks of equal size. With a weight w, its i-th block may not run
before slot (i - 1) / w and must have run by slot i / w. Of the blocks that may run, the one with
the earliest deadline takes the next slot. All deadlines are then met, and at every slot each
source has had its weight's share of blocks to within less than one block.

Weights are rounded to whole shares of a cycle of slots. The cycle is as long as the input has
blocks, so rounding adds less than one block to the deviation of a share of one slot or more. At the end of a cycle every source has had
exactly its share, so the schedule repeats: it is worked out for one cycle, and the slot of any
block follows from its number alone. No task has to see the schedule as a whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.llm.tables import read_corpus

BLOCK_ROWS = 100
CYCLE = 1000
#: Rows of a source are numbered in so many parts, so a source with a third of all rows is no single group.
PARTS = 4096


def cycle_shares(weights: dict[str, float], cycle: int = CYCLE) -> dict[str, int]:
    """Whole shares of a cycle that are nearest to the weights, at least one for each source.

    The cycle is longer than ``cycle`` if there are more than a tenth as many sources, and by the
    slots that raise shares below one.
    """
    cycle = max(cycle, 10 * len(weights))
    total = sum(weights.values())
    exact = {s: w / total * cycle for s, w in weights.items()}
    shares = {s: int(x) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (shares[s] - exact[s], s))
    for s in by_rest[:cycle - sum(shares.values())]:
        shares[s] += 1
    return {s: max(n, 1) for s, n in shares.items()}


def cycle_slots(shares: dict[str, int]) -> Iterator[tuple[str, int, int]]:
    """Earliest deadline first over one cycle: (source, number of the block in the cycle, slot)."""
    cycle = sum(shares.values())
    window = lambda s, i: (i * cycle // shares[s], -(-(i + 1) * cycle // shares[s]))
    waiting = [(window(s, 0)[0], s, 0) for s in shares]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            _, s, i = heapq.heappop(waiting)
            heapq.heappush(ready, (window(s, i)[1], s, i))
        _, s, i = heapq.heappop(ready)
        yield s, i, slot
        if i + 1 < shares[s]:
            heapq.heappush(waiting, (window(s, i + 1)[0], s, i + 1))


def tempered_weights(docs: DataFrame, power: float = 0.7) -> dict[str, float]:
    """Weights between proportional (power 1) and equal (0), so that small sources are seen more often."""
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).count().collect()
    return {r["source"]: r["count"] ** power for r in sizes}


def mix_sources(docs: DataFrame, weights: dict[str, float], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Give every row its place in the mix: the columns of ``docs`` with ``mix_slot`` and ``mix_row``.

    Rows in the order of these two hold the sources in proportion to ``weights`` (positive
    numbers by source). The order within a source is that of a hash of ``doc_id``. Each
    row appears once: when a source has ended its slots stay empty, and the others go on
    in proportion. Rows of sources without a weight come last, with a null ``mix_slot``. A null source
    counts as the source named by the empty string. Columns of ``docs`` with the two names are replaced.
    """
    spark = docs.sparkSession
    shares = cycle_shares(weights, max(CYCLE, -(-docs.count() // block_rows))) if weights else {}

    def schedule(batches):
        for _ in batches:
            for some in batched(cycle_slots(shares), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*some)], names=["source", "in_cycle", "slot"])

    slots = spark.range(0, 1, 1, 1).mapInArrow(schedule, "source STRING, in_cycle BIGINT, slot BIGINT")
    own_share = spark.createDataFrame(list(shares.items()), "source STRING, share BIGINT")

    hashed = F.xxhash64("doc_id")
    rows = docs.drop("mix_slot", "mix_row").select(
        F.struct("*").alias("row"), F.coalesce("source", F.lit("")).alias("source"),
        F.pmod(hashed, F.lit(PARTS)).alias("part"), hashed.alias("order"), "doc_id")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (docs.select(F.coalesce("source", F.lit("")).alias("source"), F.pmod(hashed, F.lit(PARTS)).alias("part"))
             .groupBy("source", "part").count()
             .select("source", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")))
    place = F.col("earlier") + F.row_number().over(Window.partitionBy("source", "part").orderBy("order", "doc_id")) - 1
    # The shares are as few as the weights that the caller gave; the slots grow with the input.
    return (rows.join(parts, ["source", "part"]).withColumn("place", place)
            .join(F.broadcast(own_share), "source", "left")
            .withColumn("block", F.expr(f"place div {block_rows}"))
            .withColumn("in_cycle", F.expr("block % share"))
            .join(slots, ["source", "in_cycle"], "left")
            .select("row.*", (F.expr("block div share") * sum(shares.values()) + F.col("slot")).alias("mix_slot"),
                    F.when(F.col("slot").isNotNull(), F.col("place") % block_rows).otherwise(F.col("place")).alias("mix_row")))


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The rows in the order of the mix, over partitions and so over written files, without its two columns."""
    keys = [F.col("mix_slot").asc_nulls_last(), F.col("mix_row").asc()]
    return mixed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("mix_slot", "mix_row")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of all documents in a mix in which small sources weigh more than their size."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs))
