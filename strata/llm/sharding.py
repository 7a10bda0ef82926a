"""Sharding by consistent hashing with virtual nodes and bounded loads.

The ring has a fixed number of cells.  Each shard owns the cells up to and
including each of its virtual nodes.  A row's key falls into a cell and goes to
the cell's owner; once a shard is full, its further rows go on clockwise to the
next virtual node whose shard has room.  Shard capacities add up to the number
of rows, so shard sizes differ by one row at most.

Where rows go depends only on how many lie in each cell.  These counts, at most
one per cell, are all that the plan is made from; the rows themselves are ranked
within their cells and never gathered.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.words import documents

CELLS = 4096
VIRTUAL_NODES = 64


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> list[int]:
    """The shard whose virtual node comes next clockwise from each cell.

    A virtual node whose cell is taken moves on to the next free one.
    """
    if shards * virtual_nodes > cells:
        raise ValueError(f"{shards} shards of {virtual_nodes} virtual nodes do not fit a ring of {cells} cells")
    owner: list[int | None] = [None] * cells
    for node in range(virtual_nodes):
        for shard in range(shards):
            at = zlib.crc32(f"{shard}/{node}".encode()) % cells
            while owner[at] is not None:
                at = (at + 1) % cells
            owner[at] = shard
    following = next(s for s in owner if s is not None)
    for at in reversed(range(cells)):
        following = owner[at] = following if owner[at] is None else owner[at]
    return owner


def assignments(counts: dict[int, int], owner: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Runs of rows (cell, first rank, rank after the last, shard, first slot).

    Cells are served clockwise from 0.  The first ``rows mod shards`` shards have
    room for one row more than the others.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, runs = [0] * shards, []
    for cell in sorted(counts):
        rank, at = 0, cell
        while rank < counts[cell]:
            shard = owner[at]
            if take := min(room[shard] - used[shard], counts[cell] - rank):
                runs.append((cell, rank, rank + take, shard, used[shard]))
                used[shard] += take
                rank += take
            at = (at + 1) % len(owner)
    return runs


def shard_rows(rows: DataFrame, key: Column, shards: int, tie: Column | None = None,
               virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, its gapless position in the shard.

    Rows of equal or null keys are told apart by ``tie``, so that they spread over
    the ring too; rows equal in both may swap slots with each other.  An empty
    table gives an empty result.  Columns named shard or slot are replaced.
    """
    spark = rows.sparkSession
    tie = F.lit(0) if tie is None else tie
    cell = F.pmod(F.xxhash64(key, F.when(key.isNull(), tie)), F.lit(CELLS)).cast("int")
    placed = rows.drop("shard", "slot").withColumns({"__cell": cell, "__key": key, "__tie": tie})
    counts = {r[0]: r[1] for r in placed.groupBy("__cell").count().collect()}
    runs = assignments(counts, ring(shards, virtual_nodes), shards)
    plan = spark.createDataFrame(runs, "__cell int, __from long, __to long, shard int, __slot long")
    rank = F.row_number().over(Window.partitionBy("__cell").orderBy("__key", "__tie")) - 1
    return (placed.withColumn("__rank", rank.cast("long"))
            .join(F.broadcast(plan), "__cell")
            .where((F.col("__rank") >= F.col("__from")) & (F.col("__rank") < F.col("__to")))
            .withColumn("slot", F.col("__slot") + F.col("__rank") - F.col("__from"))
            .drop("__cell", "__key", "__tie", "__rank", "__from", "__to", "__slot"))


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Every document's shard and its slot there, with its size and a checksum of its text."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = documents(spark, root).select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    return shard_rows(docs, F.col("doc_id"), shards, tie=F.col("text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
