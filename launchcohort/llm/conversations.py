"""Reading conversations turn by turn, in order, in tasks of bounded size.

A conversation is the rows of one ``conv_id``, ordered by ``turn``, then ``role`` and ``text`` (nulls first). Nearly
all are short and are read whole. A longer one is cut into stretches of ``STRETCH_TURNS`` turns that different tasks
can read. Each of them also gets the conversation's first turn and some of the turns before it, marked as context.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from launchcohort.llm.corpus import SLICE_BYTES, sent, staged, text_slices
from launchcohort.operators.delivery import with_position

STRETCH_TURNS = 256


def in_stretches(turns: DataFrame, before: int) -> DataFrame:
    """The turns with their ``stretch`` (from 0), and copies marked as ``context`` where a stretch follows another.

    These are the first turn and the last ``before`` turns of the stretch before. ``position`` orders the turns of
    long conversations and is null in short ones.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    sizes = turns.groupBy("conv_id").count().filter(F.col("count") > STRETCH_TURNS)
    sizes = staged(sizes.select(F.col("conv_id").alias("_id")), "long-conversations")
    of_long = F.col("conv_id").eqNullSafe(F.col("_id"))
    short = turns.join(sent(sizes), of_long, "left_anti").select(
        "conv_id", F.lit(0).cast("bigint").alias("stretch"), F.lit(None).cast("bigint").alias("position"), F.lit(False).alias("context"), "turn", "role", "text"
    )
    if sizes.isEmpty():
        return short
    rows = turns.join(sent(sizes), of_long, "left_semi").withColumn("_row", F.monotonically_increasing_id())
    placed = with_position(rows, ["conv_id", "turn", "role", "text", "_row"], "_place")
    ends = placed.groupBy(F.col("conv_id").alias("_id")).agg(F.min("_place").alias("_first"), F.max("_place").alias("_last"))
    placed = placed.join(sent(staged(ends, "long-conversations")), of_long).withColumn("position", F.col("_place") - F.col("_first"))
    placed = placed.withColumns({"_own": F.floor(F.col("position") / STRETCH_TURNS), "_end": F.floor((F.col("_last") - F.col("_first")) / STRETCH_TURNS)})
    following = F.sequence("_own", F.least(F.col("_own") + 1, F.col("_end")))
    near_end = F.col("position") % STRETCH_TURNS >= STRETCH_TURNS - before
    into = F.when(F.col("position") == 0, F.sequence("_own", "_end")).when(near_end, following).otherwise(F.array("_own"))
    long = placed.withColumn("stretch", F.explode(into)).withColumn("context", F.col("stretch") > F.col("_own"))
    return short.unionByName(long.select(short.columns))


def read_in_order(rows: DataFrame, keys: list[str], order: list[str], text: str, make: Callable[..., Iterable[tuple]], fields: str) -> DataFrame:
    """The rows (``fields`` as DDL) that ``make`` yields for each group of equal ``keys``.

    It gets the keys and an iterator over the group's rows as tuples, sorted by ``order``. Rows are sorted by Spark and
    read as a stream in slices of a few megabytes of ``text``, so only what ``make`` keeps is held in memory.
    """
    source = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    place, known = source.columns.index(text), [source.columns.index(k) for k in keys]
    schema = StructType.fromDDL(fields)
    arrow = to_arrow_schema(schema)

    def batch(made: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*made), arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for one in batches for part in text_slices(one, place))
        read = (row for part in parts for row in zip(*(c.to_pylist() for c in part.columns)))
        made, held = [], 0
        for key, group in groupby(read, lambda row: [row[i] for i in known]):
            for row in make(*key, group):
                made.append(row)
                held += 1000 + sum(len(v) for v in row if isinstance(v, (str, list)))
                if held > SLICE_BYTES:
                    yield batch(made)
                    made, held = [], 0
        if made:
            yield batch(made)

    return source.mapInArrow(run, schema)
