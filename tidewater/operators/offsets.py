"""Offsets of a partitioned message log: ranges, saved positions, resume and replay.

Vocabulary:

* a **range** ``[from_offset, until_offset)`` of one topic and partition;
* the **offset ledger**: one range per batch and partition read, with its
  ``batch_id``; a partition's current **position** is the ``until_offset`` of
  its row with the highest ``batch_id`` (the largest if that batch has several);
* **position text**: a topic's positions saved as ``0:30,1:33``.

Offsets grow with append order within a partition but may skip numbers and
start high; rows landed twice are copies with the same (topic, partition,
offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewater.functions.positions import entry_is_valid, entry_offset, entry_partition, format_positions
from tidewater.operators.sizing import broadcast_if_small, materialize

TP = ["topic", "partition"]
RANGE_COLUMNS = ["topic", "partition", "from_offset", "until_offset"]
# Rows per offset bucket in bucketed range joins.
BUCKET_ROWS = 4096
# A cell with more than this many times as many rows is split.
CROWDED = 4
MAX_SPLITS = 100


def offset_ranges(log: DataFrame) -> DataFrame:
    """Range a batch covers per partition: smallest offset, largest + 1, distinct offsets."""
    return log.groupBy(*TP).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("records"),
    )


def end_positions(log: DataFrame) -> DataFrame:
    """Per partition, the next offset after the last one landed."""
    return log.groupBy(*TP).agg((F.max("offset") + 1).alias("position"))


def export_positions(positions: DataFrame) -> DataFrame:
    """Per topic, positions as text ``partition:position`` in partition order."""
    return positions.groupBy("topic").agg(format_positions("partition", "position").alias("offsets"))


def position_entries(saved: DataFrame, ids: list[str], text: str = "offsets") -> DataFrame:
    """One row per entry of the saved text: ids, entry index, trimmed entry, validity and values.

    Null or empty text gives no entries.
    """
    has_text = F.col(text).isNotNull() & (F.trim(F.col(text)) != "")
    entries = (saved.where(has_text)
               .select(*ids, F.posexplode(F.split(F.col(text), ",")).alias("_idx", "_raw")))
    entry = F.trim(F.col("_raw"))
    return entries.select(*ids, "_idx", entry.alias("entry"), entry_is_valid(entry).alias("valid"),
                          entry_partition(entry).alias("partition"), entry_offset(entry).alias("offset"))


def import_positions(saved: DataFrame, ids: list[str] | None = None,
                     text: str = "offsets") -> tuple[DataFrame, DataFrame]:
    """Expand saved text into (positions, rejects).

    positions: ids, partition, offset; a partition listed twice keeps its later
    entry. rejects: the saved rows whose text holds any invalid entry; they
    contribute no positions. Copies of a saved row collapse to one.
    """
    ids = ids or ["consumer", "topic"]
    saved = saved.dropDuplicates(ids + [text])
    entries = position_entries(saved, ids, text)
    bad_rows = entries.groupBy(*ids).agg(F.min(F.col("valid").cast("int")).alias("_ok")).where(F.col("_ok") == 0)
    good = entries.join(bad_rows.select(*ids), ids, "left_anti")
    positions = (good.groupBy(*ids, "partition")
                 .agg(F.max_by("offset", "_idx").alias("offset")))
    rejects = saved.join(bad_rows.select(*ids), ids, "left_semi")
    return positions, rejects


def ledger_positions(ledger: DataFrame) -> DataFrame:
    """Current position per partition: the newest batch's ``until_offset`` (largest on ties)."""
    best = F.max(F.struct("batch_id", "until_offset")).alias("_b")
    return (ledger.groupBy(*TP).agg(best)
            .select(*TP, F.col("_b.batch_id").alias("batch_id"), F.col("_b.until_offset").alias("position")))


def ledger_gaps(ledger: DataFrame) -> DataFrame:
    """Rows whose range does not start where the previous range of its partition ended.

    Distinct rows, ordered by batch_id then from_offset within a partition.
    ``kind`` is ``hole`` (skipped offsets) or ``overlap`` (offsets read again).
    """
    rows = ledger.select("batch_id", *RANGE_COLUMNS).distinct()
    w = Window.partitionBy(*TP).orderBy("batch_id", "from_offset", "until_offset")
    with_prev = rows.withColumn("prev_until", F.lag("until_offset").over(w))
    gaps = with_prev.where(F.col("prev_until").isNotNull() & (F.col("from_offset") != F.col("prev_until")))
    return gaps.select(*TP, "batch_id", "prev_until", "from_offset",
                       F.when(F.col("from_offset") > F.col("prev_until"), "hole").otherwise("overlap").alias("kind"))


def resume(log: DataFrame, positions: DataFrame, unknown: str = "read") -> DataFrame:
    """Log rows at or after their partition's saved ``position`` (inclusive).

    ``unknown='read'`` reads partitions without a position whole;
    ``unknown='skip'`` leaves them out. The positions table has one row per
    partition; it is broadcast when proven small, so the log is not shuffled.
    """
    if unknown not in ("read", "skip"):
        raise ValueError("unknown must be 'read' or 'skip'")
    pos = broadcast_if_small(positions.select(*TP, F.col("position").alias("_start")))
    how = "left" if unknown == "read" else "inner"
    joined = log.join(pos, TP, how)
    keep = F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))
    return joined.where(keep).select(*log.columns)


def _offset_buckets(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How to cut each partition's offsets into buckets of about ``BUCKET_ROWS`` rows.

    A partition is cut into cells of equal width. Offsets with gaps (one far-off offset is enough) crowd few
    cells, so a crowded cell is split at approximate quantiles, into at most ``MAX_SPLITS`` parts. Returns the
    cells of each partition and the splits of the crowded ones.
    """
    stats = log.groupBy(*TP).agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    width = F.ceil((F.col("_hi") - F.col("_lo") + 1).cast("double") * BUCKET_ROWS / F.col("_n")).cast("long")
    stats = broadcast_if_small(stats.select(*TP, "_lo", "_hi", F.greatest(F.lit(1), width).alias("_width")))
    cells = log.join(stats, TP).withColumn("_cell", _div(F.col("offset") - F.col("_lo"), F.col("_width")))
    crowded = broadcast_if_small(cells.groupBy(*TP, "_cell").agg(F.count(F.lit(1)).alias("_n"))
                                 .where(F.col("_n") > CROWDED * BUCKET_ROWS))
    quantiles = F.percentile_approx("offset", F.lit([i / MAX_SPLITS for i in range(1, MAX_SPLITS)]), 100 * MAX_SPLITS)
    step = F.greatest(F.lit(1), F.floor(F.lit(MAX_SPLITS * BUCKET_ROWS) / F.col("_n")))
    splits = (cells.join(crowded, [*TP, "_cell"]).groupBy(*TP, "_cell").agg(quantiles.alias("_q"), F.first("_n").alias("_n"))
              .select(*TP, "_cell", F.array_distinct(F.filter("_q", lambda q, i: (i + 1) % step == 0)).alias("_splits")))
    return stats, broadcast_if_small(splits)


def _div(a: F.Column, b: F.Column) -> F.Column:
    return F.call_function("div", a, b)


def _bucket(offset: F.Column) -> F.Column:
    """Bucket number, which grows with the offset; needs the columns of a cell and its splits, if any."""
    return F.col("_cell") * MAX_SPLITS + F.coalesce(F.size(F.filter("_splits", lambda s: s <= offset)), F.lit(0))


def _with_bucket(rows: DataFrame, offset: str, buckets: tuple[DataFrame, DataFrame], how: str = "inner") -> DataFrame:
    """Rows with the bucket ``_bkt`` of an offset column, and with ``_lo`` and ``_hi`` of their partition."""
    stats, splits = buckets
    return (rows.join(stats, TP, how).withColumn("_cell", _div(F.col(offset) - F.col("_lo"), F.col("_width")))
            .join(splits, [*TP, "_cell"], "left").withColumn("_bkt", _bucket(F.col(offset)))
            .drop("_width", "_cell", "_splits"))


def read_ranges(log: DataFrame, ranges: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Log rows inside each range ``[from_offset, until_offset)``, with the range's ``carry`` columns.

    Overlapping or repeated ranges repeat rows; empty ranges give nothing. The
    join is an equi-join on (topic, partition, offset bucket): each range is
    expanded only into the buckets it touches, so a long partition is split
    across tasks and a range never meets rows outside its buckets.
    """
    carry = carry or []
    stats, splits = buckets = _offset_buckets(log)
    first, last = F.greatest("from_offset", "_lo"), F.least(F.col("until_offset") - 1, "_hi")
    cells = F.sequence(_div(F.col("_a") - F.col("_lo"), F.col("_width")), _div(F.col("_z") - F.col("_lo"), F.col("_width")))
    rng = (ranges.where(F.col("from_offset") < F.col("until_offset")).join(stats, TP)
           .withColumns({"_a": first, "_z": last}).where(F.col("_a") <= F.col("_z"))
           .withColumn("_cell", F.explode(cells)).join(splits, [*TP, "_cell"], "left"))
    rng = rng.select(*TP, *carry, "from_offset", "until_offset",
                     F.explode(F.sequence(_bucket(F.col("_a")), _bucket(F.col("_z")))).alias("_bkt"))
    rows = _with_bucket(log, "offset", buckets)
    hit = rows.join(rng, [*TP, "_bkt"]).where(
        (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset")))
    return hit.select(*carry, *log.columns)


def unread_after(log: DataFrame, probes: DataFrame, ids: list[str]) -> DataFrame:
    """For each probe (ids, topic, partition, position): the log's end position,
    the lag to it and the number of distinct offsets at or after ``position``.

    No probe is paired with log rows. Distinct offsets are counted per offset
    bucket; probes are merged into the bucket counts of their partition and
    into the offsets of their own bucket, and running sums over those two
    orderings give the whole buckets after the probe and the offsets at or
    after it inside its bucket.
    """
    distinct = log.select(*TP, "offset").distinct()
    buckets = _offset_buckets(distinct)
    keyed = _with_bucket(distinct, "offset", buckets)
    pk = ids + TP
    located = (_with_bucket(probes, "position", buckets, "left")
               .select(*pk, "position", (F.col("_hi") + 1).alias("end_offset"), "_bkt"))
    mapped = located.where(F.col("_bkt").isNotNull())
    no_ids = [F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in ids]

    # Whole buckets after the probe's bucket: in descending (bucket, probe)
    # order, the running count up to the probe row. Running frames from the
    # start are linear; frames to the end would be recomputed per row.
    counts = keyed.groupBy(*TP, "_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
    coarse = (counts.select(*no_ids, *TP, "_bkt", "_cnt", F.lit(0).alias("_probe"))
              .unionByName(mapped.select(*ids, *TP, "_bkt", F.lit(0).cast("long").alias("_cnt"),
                                         F.lit(1).alias("_probe"))))
    after = (Window.partitionBy(*TP).orderBy(F.col("_bkt").desc(), F.col("_probe").desc())
             .rowsBetween(Window.unboundedPreceding, 0))
    whole = (coarse.withColumn("_whole", F.sum("_cnt").over(after))
             .where(F.col("_probe") == 1).select(*pk, "_bkt", "_whole"))

    # Offsets at or after the position inside its bucket: in descending offset
    # order with the probe after equal offsets, the running count up to it.
    fine = (keyed.select(*no_ids, *TP, "_bkt", F.col("offset").alias("_v"), F.lit(0).alias("_probe"))
            .unionByName(mapped.select(*ids, *TP, "_bkt", F.col("position").alias("_v"), F.lit(1).alias("_probe"))))
    rest = (Window.partitionBy(*TP, "_bkt").orderBy(F.col("_v").desc(), F.col("_probe"))
            .rowsBetween(Window.unboundedPreceding, 0))
    inside = (fine.withColumn("_inside", F.sum(1 - F.col("_probe")).over(rest))
              .where(F.col("_probe") == 1).select(*pk, "_bkt", "_inside"))

    # Repeated probes collapse to one before the counts are attached.
    located = located.dropDuplicates(pk + ["position"])
    whole = whole.dropDuplicates(pk + ["_bkt"])
    inside = inside.groupBy(*pk, "_bkt").agg(F.max("_inside").alias("_inside"))
    out = (located.join(whole, pk + ["_bkt"], "left").join(inside, pk + ["_bkt"], "left"))
    return out.select(
        *pk, "position", "end_offset",
        (F.col("end_offset") - F.col("position")).alias("lag"),
        (F.coalesce("_whole", F.lit(0)) + F.coalesce("_inside", F.lit(0))).cast("long").alias("unread"),
    )


def hole_ranges(ledger: DataFrame) -> DataFrame:
    """The ranges a consumer skipped: ``[prev_until, from_offset)`` of every ledger hole,
    tagged with the batch that started past it."""
    holes = ledger_gaps(ledger).where(F.col("kind") == "hole")
    return holes.select("batch_id", *TP, F.col("prev_until").alias("from_offset"),
                        F.col("from_offset").alias("until_offset"))


def overlap_replays(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per batch and partition, the log records it read although they had been read before.

    Each ledger row is one read of its range. The ends of all ranges cut a partition into segments, whose distinct log records
    are counted once; ranges then meet segments and never single records. Returns ``batch_id``, topic,
    partition, ``reread`` (records that a batch with a lower id had read), their ``first_offset`` and ``last_offset``, and
    ``extra_reads`` (reads of records, less the records that the batch was first to read) where that is above 0.
    """
    reads = materialize(ledger.select("batch_id", *RANGE_COLUMNS).where(F.col("from_offset") < F.col("until_offset")))
    cuts = reads.select(*TP, F.explode(F.array("from_offset", "until_offset")).alias("cut")).distinct()
    along = Window.partitionBy(*TP).orderBy("cut")
    cuts = materialize(cuts.select(*TP, "cut", F.row_number().over(along).alias("segment"), F.lead("cut").over(along).alias("next")))
    segments = cuts.where(F.col("next").isNotNull()).select(*TP, "segment", F.col("cut").alias("from_offset"), F.col("next").alias("until_offset"))
    held = (read_ranges(log.select(*TP, "offset").distinct(), segments, carry=["segment"])
            .groupBy(*TP, "segment").agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("lo"), F.max("offset").alias("hi")))
    start = cuts.select(*TP, F.col("cut").alias("from_offset"), F.col("segment").alias("_i"))
    end = cuts.select(*TP, F.col("cut").alias("until_offset"), F.col("segment").alias("_j"))
    covered = (reads.join(start, [*TP, "from_offset"]).join(end, [*TP, "until_offset"])
               .select("batch_id", *TP, F.explode(F.sequence(F.col("_i"), F.col("_j") - 1)).alias("segment"))
               .groupBy("batch_id", *TP, "segment").agg(F.count(F.lit(1)).alias("reads")))
    covered = materialize(covered.join(held, [*TP, "segment"]))
    first = covered.groupBy(*TP, "segment").agg(F.min("batch_id").alias("first"))
    again = F.col("batch_id") > F.col("first")
    out = covered.join(first, [*TP, "segment"]).groupBy("batch_id", *TP).agg(
        F.sum(F.when(again, F.col("records")).otherwise(0)).alias("reread"),
        F.min(F.when(again, F.col("lo"))).alias("first_offset"), F.max(F.when(again, F.col("hi"))).alias("last_offset"),
        F.sum(F.col("records") * (F.col("reads") - F.when(again, 0).otherwise(1))).alias("extra_reads"))
    return out.where(F.col("extra_reads") > 0)


def read_plan(saved: DataFrame, log: DataFrame, topics: list[str]) -> tuple[DataFrame, DataFrame]:
    """Each consumer's bounded read of ``topics``, from its saved positions to the log's end, and the refused saved rows.

    The plan has ``consumer``, ``starting_offsets`` and ``ending_offsets``: JSON texts that name every partition the log holds, as a
    bounded Kafka read takes them. -2 stands for the earliest offset of a partition that was never saved. Consumers with malformed
    text for any of the topics have no plan.
    """
    positions, rejects = import_positions(saved.where(F.col("topic").isin(topics)).select("consumer", "topic", "offsets"))
    ends = end_positions(log.where(F.col("topic").isin(topics))).withColumnRenamed("position", "_end")
    planned = (saved.select("consumer").distinct().join(rejects.select("consumer").distinct(), "consumer", "left_anti")
               .withColumn("topic", F.explode(F.array(*[F.lit(t) for t in topics]))))
    reads = (planned.join(broadcast_if_small(ends), "topic", "left").join(positions, ["consumer", "topic", "partition"], "left")
             .select("consumer", "topic", "partition", F.coalesce("offset", F.lit(-2)).alias("start"), F.greatest("_end", "offset").alias("end")))

    def text(side: str) -> F.Column:
        # A topic that the log does not hold has no partitions, and is left out.
        entries = F.array_sort(F.collect_list(F.when(F.col("partition").isNotNull(), F.struct("partition", side))))
        return F.array_join(F.transform(entries, lambda e: F.format_string('"%d":%d', e["partition"], e[side])), ",")

    per_topic = reads.groupBy("consumer", "topic").agg(text("start").alias("start"), text("end").alias("end"))

    def whole(side: str) -> F.Column:
        entries = F.array_sort(F.collect_list(F.when(F.col(side) != "", F.format_string('"%s":{%s}', F.col("topic"), F.col(side)))))
        return F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))

    return per_topic.groupBy("consumer").agg(whole("start").alias("starting_offsets"), whole("end").alias("ending_offsets")), rejects
