"""Mixes sources to target sizes by entropy balancing.

Every document starts at a rate of one copy. The rates are then moved as little as possible (in
relative entropy) until each source's words meet its target: the solution is an exponential tilt by
document size, capped at ``MOST_COPIES``, with one multiplier for each source. The multipliers solve a
convex problem by Newton steps, and each step is one aggregation over all sizes. At last the
rates are rounded to whole copies so that each source still meets its target.

Documents of one source and size share a rate, so all of this works on counts by source and size;
only the last step goes back to documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchcohort.llm.corpus import read, staged

# Weights given to the sources in order, repeating.
WEIGHTS = (5, 2, 1)
# No document, and so no source, is taken more often than this.
MOST_COPIES = 3
# Newton steps end when every source is this near its target, or after so many.
NEAR = 1e-4
STEPS = 40
# Documents of one source and size are ranked in parts of about this many.
PART_ROWS = 4096


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    words = F.split(F.ltrim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")), " ")
    return F.coalesce(F.size(F.filter(words, lambda w: w != "")), F.lit(0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source of ``sizes`` (source, size, n).

    Sources in code-point order, null last, get the weights in turn and share the size of everything. No
    target exceeds ``MOST_COPIES`` times its source's size; what is left over goes to the others by weight.
    A source is one row here, and all of them are ranked together.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")).cast("double"))
    # Sources reach their limits in the order of limit by weight. Those before the first one that
    # stays within its share of what the others leave are at their limits.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_ = Window.partitionBy()
    left = F.sum("source_size").over(all_) - MOST_COPIES * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = left / F.sum("weight").over(rest)
    filled = sources.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= MOST_COPIES * F.col("source_size"))
    final = F.min(F.when(F.col("open"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(all_)["level"]
    target = F.least(MOST_COPIES * F.col("source_size").cast("double"), F.coalesce(final, F.lit(0.0)) * F.col("weight"))
    return filled.select("source", "source_size", target.alias("target"))


def _rate(tilt: Column) -> Column:
    """Copies of a document whose size, by the mean size of its source, is ``unit``."""
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(tilt * F.col("unit"), F.lit(5.0))))


def tilted_rates(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``sizes`` with the target and the ``rate`` of each source and size.

    The multipliers are found between bounds: a Newton step that leaves them is replaced by their middle.
    """
    means = sizes.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    units = sizes.filter("size > 0").alias("s").join(means.alias("m"), same("s", "m")).select("s.*", (F.col("size") / F.col("mean")).alias("unit"))
    units = staged(units.alias("u").join(targets.alias("t"), same("u", "t")).select("u.*", "source_size", "target"), "sizes")
    state = units.groupBy("source").agg(F.lit(0.0).alias("tilt"), F.lit(-4000.0).alias("low"), F.lit(4000.0).alias("high"), F.lit(1.0).alias("off"))
    for _ in range(STEPS):
        words = F.col("n") * F.col("size") * _rate(F.col("tilt"))
        free = F.when(_rate(F.col("tilt")) < MOST_COPIES, words * F.col("unit")).otherwise(0.0)
        met = units.alias("u").join(state.alias("t"), same("u", "t")).groupBy("u.source", "tilt", "low", "high").agg(
            F.sum(words).alias("words"), F.sum(free).alias("slope"), F.first("target").alias("target")
        )
        over = F.col("words") > F.col("target")
        met = met.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt"))).withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
        # The step is taken on the logarithm of the words, which is nearly straight in the multiplier.
        step = F.col("tilt") - F.when(F.col("slope") > 0, F.log(F.col("words") / F.col("target")) * F.col("words") / F.col("slope"))
        inside = (step > F.col("low")) & (step < F.col("high"))
        middle = (F.greatest("low", F.col("tilt") * 2 - 8) + F.least("high", F.col("tilt") * 2 + 8)) / 2
        off = F.abs(F.col("words") / F.col("target") - 1)
        state = met.withColumn("off", off).select(
            "source", F.when(F.col("off") <= NEAR, F.col("tilt")).when(inside, step).otherwise(middle).alias("tilt"), "low", "high", "off"
        )
        state = staged(state, "tilts")
        if (state.agg(F.max("off")).first()[0] or 0) <= NEAR:
            break
    return units.alias("u").join(state.alias("t"), same("u", "t")).select("u.*", _rate(F.col("tilt")).alias("rate"))


def _whole_copies(rates: DataFrame) -> DataFrame:
    """``copies`` of all documents of each source and size together, as whole numbers.

    Running totals are rounded from the largest size down. What the source then misses or has too many is
    made up with single copies, in one size for each power of two.
    """
    down = Window.partitionBy("source").orderBy(F.col("size").desc())
    total = F.sum(F.col("n") * F.col("rate")).over(down)
    rounded = rates.withColumn("_total", F.round(total)).withColumn("copies", F.col("_total") - F.coalesce(F.lag("_total").over(down), F.lit(0.0)))
    rounded = rounded.withColumn("copies", F.least(F.greatest("copies", F.lit(0)), MOST_COPIES * F.col("n")).cast("bigint")).drop("_total")
    spare = F.struct((MOST_COPIES * F.col("n") - F.col("copies")).alias("more"), F.col("copies").alias("less"), "size")
    steps = rounded.groupBy("source", F.floor(F.log2("size")).alias("power")).agg(
        F.max_by(spare, F.least(MOST_COPIES * F.col("n") - F.col("copies"), "copies")).alias("step"), F.sum(F.col("copies") * F.col("size")).alias("words"), F.first("target").alias("target")
    )
    steps = steps.groupBy("source").agg(
        F.reverse(F.array_sort(F.collect_list(F.struct(F.col("step.size"), F.col("step.more"), F.col("step.less"))))).alias("steps"), (F.first("target") - F.sum("words")).alias("missing")
    )
    start = F.struct(F.col("missing").alias("missing"), F.array().cast("array<struct<size:bigint,extra:bigint>>").alias("made"))

    def make_up(done: Column, step: Column) -> Column:
        wanted = F.round(done["missing"] / step["size"]).cast("bigint")
        extra = F.greatest(-step["less"], F.least(step["more"], wanted))
        return F.struct((done["missing"] - extra * step["size"]).alias("missing"), F.concat(done["made"], F.array(F.struct(step["size"].alias("size"), extra.alias("extra")))).alias("made"))

    extra = steps.select("source", F.explode(F.aggregate("steps", start, make_up)["made"]).alias("made")).select("source", "made.*")
    on = F.col("r.source").eqNullSafe(F.col("e.source")) & (F.col("r.size") == F.col("e.size"))
    return rounded.alias("r").join(extra.alias("e"), on, "left").select("r.source", "r.size", "r.n", (F.col("copies") + F.coalesce("extra", F.lit(0))).alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, id_column: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """How often the mix takes each document.

    Returns each row's id and ``source``, ``size`` (words), ``source_size``, ``target`` (words the mix
    shall take of its source) and ``copies``, 0 to ``MOST_COPIES``. Documents without words are never taken. Which
    documents of one size get the odd copies follows from a hash of the id, so reruns agree. A null source is a
    source. Rows that repeat an id or have none are mixed like any others. The ``keep`` columns are
    returned too, and tell such rows apart; other columns are ignored.
    """
    rows = staged(docs.select(F.col(id_column).alias("id"), "source", word_count(F.col("text")).cast("bigint").alias("size"), *keep), "document-sizes")
    sizes = staged(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "source-sizes")
    targets = staged(source_targets(sizes, weights), "targets")
    copies = _whole_copies(tilted_rates(sizes, targets))
    on = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source")) & (F.col(f"{a}.size") == F.col(f"{b}.size"))
    # Equal documents are dealt into parts; each part gets its share of the odd copies, the next whole number at a time.
    part = F.pmod(F.xxhash64("d.id"), F.ceil(F.col("c.n") / PART_ROWS))
    dealt = rows.alias("d").join(copies.alias("c"), on("d", "c"), "left").select("d.*", F.col("c.n").alias("n"), "copies", part.alias("part"))
    parts = dealt.filter("copies > 0").groupBy("source", "size", "part", "n", "copies").agg(F.count("*").alias("held"))
    upto = F.sum("held").over(Window.partitionBy("source", "size").orderBy("part"))
    odd = F.col("copies") % F.col("n")
    share = F.floor(upto * odd / F.col("n")) - F.floor((upto - F.col("held")) * odd / F.col("n"))
    parts = parts.select("source", "size", "part", share.alias("odd"))
    rank = F.row_number().over(Window.partitionBy("d.source", "d.size", "d.part").orderBy(F.xxhash64("d.id", F.lit(1)), "d.id", *[f"d.{c}" for c in keep]))
    taken = dealt.alias("d").join(parts.alias("p"), on("d", "p") & (F.col("d.part") == F.col("p.part")), "left")
    taken = taken.select("d.*", (F.floor(F.col("copies") / F.col("n")) + F.when(rank <= F.col("odd"), 1).otherwise(0)).alias("taken"))
    known = taken.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    return known.select(F.col("id").alias(id_column), "d.source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("copies"), *[f"d.{c}" for c in keep])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources takes of each document."""
    mixed = mix_sources(read(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
