"""Pack documents into training sequences of a fixed number of tokens.

The packing is planned on the histogram of lengths, which has one row per
length however many documents there are.  Documents then take the planned
places by their rank among the documents of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from skyledger.llm.numbering import number_within
from skyledger.llm.token_files import documents
from skyledger.session import new_work_dir


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit over lengths, longest first: each item goes where the least room is left that holds it.

    ``counts`` has the number of items of each length.  Returns rows (length,
    first rank, end rank, first sequence, items per sequence, offset): item
    number r of a length, from 0, belongs to the row whose ranks hold it.
    Sequences with equal room left are handled together, so the work depends
    on the capacity and not on the number of items.
    """
    room_left: dict[int, list[tuple[int, int]]] = {}  # room: runs of sequences [first, end)
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = min((r for r in room_left if r >= length), default=capacity)
            each = room // length
            if room in room_left:
                first, end = room_left[room].pop()
                if not room_left[room]:
                    del room_left[room]
            else:
                first, end = opened, opened - (-left // each)
                opened = end
            for n, per in ((min(end - first, left // each), each), (1, left % each)):
                if n and per and left and first < end:
                    plan.append((length, rank, rank + n * per, first, per, capacity - room))
                    if room > per * length:
                        room_left.setdefault(room - per * length, []).append((first, first + n))
                    rank, left, first = rank + n * per, left - n * per, first + n
            if first < end:
                room_left.setdefault(room, []).append((first, end))
    return plan


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``items``, which has columns item (distinct) and length (1 to ``capacity``).

    ``items`` is read three times: pass a stored table.
    """
    counts = {r["length"]: r["n"] for r in items.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = items.sparkSession.createDataFrame(
        plan_best_fit(counts, capacity), "size long, low long, high long, first long, per long, begin long")
    ranked = number_within(items, "length", "item", "rank")
    nth = F.col("rank") - F.col("low")
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("low"))
                        & (F.col("rank") < F.col("high")))
            .withColumn("sequence_id", F.col("first") + F.floor(nth / F.col("per")))
            .withColumn("offset", F.col("begin") + F.pmod(nth, F.col("per")) * F.col("length"))
            .drop("rank", "size", "low", "high", "first", "per", "begin"))


def pack_documents(docs: DataFrame, config: str, end: int, capacity: int) -> DataFrame:
    """Pack ``docs`` (doc_id, text), encoded with a byte-level BPE file and ended by ``end``.

    Only documents of more than ``capacity`` tokens are cut: into pieces of that
    length, of which the first may be shorter.  Returns a row per piece: doc_id,
    piece, start (the document's ids before it), length, ids_crc32, sequence_id,
    offset.  Null texts count as empty and hold just the end token.
    """
    @F.pandas_udf("n long, crcs array<long>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for ids in documents(batch, config, end):
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows.append((len(ids), [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])]))
            yield pd.DataFrame(rows, columns=["n", "crcs"])

    path = new_work_dir(docs.sparkSession, "pieces")
    docs.select("doc_id", measure("text").alias("m")).select("doc_id", "m.*").write.parquet(path)
    first = F.pmod(F.col("n") - 1, F.lit(capacity)) + 1
    pieces = (docs.sparkSession.read.parquet(path).select("doc_id", first.alias("first"), F.posexplode("crcs").alias("piece", "ids_crc32"))
              .select("doc_id", "piece", F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity)
                      .cast("long").alias("start"),
                      F.when(F.col("piece") == 0, F.col("first")).otherwise(capacity).cast("long").alias("length"),
                      "ids_crc32", F.xxhash64("doc_id", "piece", "ids_crc32").alias("item")))
    return pack(pieces, capacity).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
