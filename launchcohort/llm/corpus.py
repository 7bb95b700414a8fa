"""What the corpus operators share: reading tables, staging, and numpy work on whole texts.

Texts travel to Python as UTF-8 bytes in Arrow batches and are handed over in slices of a few
megabytes, so a task's memory follows the longest single text and not the size of a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from launchcohort.runtime import fresh_dir

# Texts of about this many bytes are measured together.
SLICE_BYTES = 2 << 20
# Up to this many rows of one or two numbers are sent to every task (some 100 MB there).
SENT_ROWS = 2_000_000

_UPPER = bytes(range(65, 91))
# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_WORD_CHARS = bytes(
    c + 32 if c in _UPPER else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to a fresh folder under the shared checkpoint folder and reads it back.

    Later steps then start from files that outlive any executor instead of a long lineage.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sent(rows: DataFrame, most: int = SENT_ROWS) -> DataFrame:
    """``rows`` for a join that leaves the other side in place, if there are at most ``most`` of them.

    More rows are joined by a shuffle. They are counted first, so they should be staged.
    """
    return F.broadcast(rows) if rows.count() <= most else rows


def alphanumeric_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for null."""
    return text.translate(_WORD_CHARS).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased; none for null."""
    return text.lower().split() if text else []


def fold(key: Column, folds: int) -> Column:
    """The fixed fold of a row: crc32 of its key as text, modulo the number of folds."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices whose texts in ``column`` take a few megabytes, or one long text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if len(sizes) > start:
        yield batch.slice(start)


def measure_texts(
    docs: DataFrame,
    keep: Sequence[Column | str],
    text: Column | str,
    measure: Callable[[list[bytes | None]], Sequence],
    fields: str,
) -> DataFrame:
    """The ``keep`` columns of every row beside what ``measure`` makes of its text.

    ``measure`` gets a list of texts as UTF-8 bytes (or None) and returns one sequence for each
    of ``fields`` (DDL), with one value for each text.
    """
    source = docs.select(*keep, (F.col(text) if isinstance(text, str) else text).cast("binary").alias("_text"))
    kept = len(source.columns) - 1
    schema = StructType([*source.schema.fields[:kept], *StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, kept):
                made = measure(part.column(kept).to_pylist())
                columns = [part.column(i).cast(arrow.field(i).type) for i in range(kept)]
                columns += [pa.array(v, arrow.field(kept + i).type) for i, v in enumerate(made)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return source.mapInArrow(run, schema)
