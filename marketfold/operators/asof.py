"""As-of lookups of probes against trades, without an inequality join.

Trades and probes are unioned and scanned in time order inside
(symbol, time bucket) windows with a running ``last(..., ignorenulls)``;
probes that find no trade inside their bucket take the edge trade of the
nearest non-empty bucket from a per-bucket table. Only buckets that hold a
probe (or, for the nearby-trade lookup, lie within k non-empty buckets of
one) are sorted; the rest of the trades feed a partial aggregation. The
nearest lookup takes both directions from one scan. A busy symbol is spread
over its buckets, and no pairs of probes and trades are ever formed.

The per-bucket table can be given as ``summary``; then ``trades`` needs to hold
the trades of the scanned buckets only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfold.operators.sequence import bucket_of

# Width of the time buckets that bound each window partition.
BUCKET_SECONDS = 3600


def _bucket(ts: str, seconds: int):
    return bucket_of(F.unix_micros(F.col(ts)), seconds * 1_000_000)


def _first_and_last(first, last) -> list[Column]:
    """The earliest and the latest trade of a group, of each time the one with the lowest ID."""
    return [F.min(first).alias("first"), F.max_by(last, F.struct(last["trade_time"], -last["trade_id"])).alias("last")]


def bucket_summary(trades: DataFrame, bucket_seconds: int = BUCKET_SECONDS, by: Sequence[str] = ()) -> DataFrame:
    """Per symbol and time bucket (and the columns ``by``): the number of ``trades`` and
    the ``first`` and ``last`` of them (time and ID). Trades without a time are left out."""
    timed = trades.filter("trade_time is not null").withColumn("bucket", _bucket("trade_time", bucket_seconds))
    trade = F.struct("trade_time", "trade_id")
    return timed.groupBy(*by, "symbol", "bucket").agg(F.count(F.lit(1)).alias("trades"), *_first_and_last(trade, trade))


def merged_summary(parts: DataFrame) -> DataFrame:
    """One summary from those of several parts of the trades."""
    return parts.groupBy("symbol", "bucket").agg(F.sum("trades").alias("trades"), *_first_and_last(F.col("first"), F.col("last")))


def _numbered_buckets(summary: DataFrame, probes: DataFrame, bucket_seconds: int) -> tuple[DataFrame, DataFrame]:
    """The buckets with trades, numbered by time (``_ord``), and those of the probes; both
    with the number of trades before them (``_base``), the latter also with the number of
    buckets before them (``_o``) and of all trades of the symbol (``_total``)."""
    counts = summary.select("symbol", F.col("bucket").alias("_bk"), F.col("trades").alias("_n"))
    marks = probes.select("symbol", _bucket("target_time", bucket_seconds).alias("_bk")).distinct()
    # A probe's bucket has no count and comes before the one with its trades.
    w = Window.partitionBy("symbol").orderBy("_bk", F.col("_n").asc_nulls_first())
    before_row = w.rowsBetween(Window.unboundedPreceding, -1)
    table = counts.unionByName(marks, allowMissingColumns=True).select(
        "symbol", "_bk", "_n",
        F.count("_n").over(before_row).alias("_o"),
        F.coalesce(F.sum("_n").over(before_row), F.lit(0)).alias("_base"),
        F.sum("_n").over(Window.partitionBy("symbol")).alias("_total"))
    buckets = table.filter(F.col("_n").isNotNull()).select("symbol", "_bk", (F.col("_o") + 1).alias("_ord"), "_base")
    return buckets, table.filter(F.col("_n").isNull()).select("symbol", "_bk", "_o", "_base", "_total")


def _within(buckets: DataFrame, at_probe: DataFrame, reach: int) -> DataFrame:
    return (at_probe.select("symbol", F.explode(F.sequence(F.col("_o") + 1 - reach, F.col("_o") + 1 + reach)).alias("_ord"))
            .distinct().join(buckets, ["symbol", "_ord"]).select("symbol", "_bk"))


def near_buckets(summary: DataFrame, probes: DataFrame, reach: int = 0, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The buckets (symbol, bucket) whose trades a lookup of ``probes`` scans: the probes' own
    and, for a ``reach`` above 0, so many with trades on both sides."""
    if not reach:
        return probes.select("symbol", _bucket("target_time", bucket_seconds).alias("bucket")).distinct()
    return _within(*_numbered_buckets(summary, probes, bucket_seconds), reach).withColumnRenamed("_bk", "bucket")


def asof(trades: DataFrame, probes: DataFrame, forward: bool = True, bucket_seconds: int = BUCKET_SECONDS,
         summary: DataFrame | None = None) -> DataFrame:
    """Per probe (probe_id, symbol, target_time): the trade with the smallest
    time at or after the target (``forward``) or the largest time at or
    before it; among trades of that time the lowest ID. Adds ``trade_id``
    and ``trade_time`` (null when there is none)."""
    p = probes.select("symbol", "probe_id", F.col("target_time").alias("_t"),
                      F.lit(None).cast("bigint").alias("trade_id"), F.lit(1).alias("_kind"))
    p = p.withColumn("_bk", _bucket("_t", bucket_seconds))
    # Only buckets holding a probe are scanned trade by trade; the semi join
    # against their (small, distinct) keys keeps the sort off the rest.
    t = trades.select("symbol", F.lit(None).cast("bigint").alias("probe_id"), F.col("trade_time").alias("_t"),
                      "trade_id", F.lit(0).alias("_kind"))
    probe_buckets = p.select("symbol", "_bk").distinct()
    t = t.withColumn("_bk", _bucket("_t", bucket_seconds)).join(probe_buckets, ["symbol", "_bk"], "left_semi")
    u = t.unionByName(p)
    time_order = F.col("_t").desc() if forward else F.col("_t").asc()
    # Trades of the probe's own time come before it; the lowest ID comes last.
    w = (Window.partitionBy("symbol", "_bk").orderBy(time_order, F.col("_kind").asc(), F.col("trade_id").desc())
         .rowsBetween(Window.unboundedPreceding, 0))
    hit = F.when(F.col("_kind") == 0, F.struct(F.col("_t").alias("trade_time"), "trade_id"))
    scanned = u.withColumn("_m", F.last(hit, ignorenulls=True).over(w)).filter(F.col("_kind") == 1)

    # Edge trade of every non-empty bucket: the first one for a forward
    # lookup, the last one (lowest ID among its time) for a backward one.
    summary = summary or bucket_summary(trades, bucket_seconds)
    edge = summary.select("symbol", F.col("bucket").alias("_bk"), F.col("first" if forward else "last").alias("_e"))
    # Every probe bucket gets a fill value (used only where the scan found
    # none), so the scan itself is not evaluated a second time.
    marks = probe_buckets.select("symbol", "_bk", F.lit(None).cast(edge.schema["_e"].dataType).alias("_e"), F.lit(1).alias("_mk"))
    seq = edge.withColumn("_mk", F.lit(0)).unionByName(marks)
    bucket_order = F.col("_bk").desc() if forward else F.col("_bk").asc()
    w2 = Window.partitionBy("symbol").orderBy(bucket_order, F.col("_mk").desc()).rowsBetween(Window.unboundedPreceding, 0)
    fill = seq.withColumn("_fill", F.last("_e", ignorenulls=True).over(w2)).filter(F.col("_mk") == 1).select(
        "symbol", "_bk", "_fill")

    out = scanned.join(fill, ["symbol", "_bk"], "left")
    m = F.coalesce(F.col("_m"), F.col("_fill"))
    return out.select("probe_id", "symbol", F.col("_t").alias("target_time"),
                      m["trade_id"].alias("trade_id"), m["trade_time"].alias("trade_time"))


def forward_asof(trades: DataFrame, probes: DataFrame, bucket_seconds: int = BUCKET_SECONDS,
                 summary: DataFrame | None = None) -> DataFrame:
    return asof(trades, probes, True, bucket_seconds, summary)


def _diff_micros(a: str, b: str):
    return F.unix_micros(F.col(a)) - F.unix_micros(F.col(b))


def _both_ways(trades: DataFrame, probes: DataFrame, bucket_seconds: int, summary: DataFrame | None) -> DataFrame:
    """Per probe, the forward match (``f_id``, ``f_t``: smallest time at or
    after the target) and the backward match (``b_id``, ``b_t``: largest
    time at or before it), the lowest ID among equal times, from one union
    of probes with the trades of their buckets (two orderings over one
    shuffle) and one per-bucket edge table for probes whose bucket has none."""
    p = probes.select("symbol", "probe_id", F.col("target_time").alias("_t"),
                      F.lit(None).cast("bigint").alias("trade_id"), F.lit(1).alias("_kind"))
    p = p.withColumn("_bk", _bucket("_t", bucket_seconds))
    probe_buckets = p.select("symbol", "_bk").distinct()
    t = trades.select("symbol", F.lit(None).cast("bigint").alias("probe_id"), F.col("trade_time").alias("_t"),
                      "trade_id", F.lit(0).alias("_kind"))
    t = t.withColumn("_bk", _bucket("_t", bucket_seconds)).join(probe_buckets, ["symbol", "_bk"], "left_semi")
    u = t.unionByName(p)
    hit = F.when(F.col("_kind") == 0, F.struct(F.col("_t").alias("trade_time"), "trade_id"))
    # Trades of the probe's own time come before it; the lowest ID comes last.
    wf = (Window.partitionBy("symbol", "_bk").orderBy(F.col("_t").desc(), F.col("_kind").asc(), F.col("trade_id").desc())
          .rowsBetween(Window.unboundedPreceding, 0))
    wb = (Window.partitionBy("symbol", "_bk").orderBy(F.col("_t").asc(), F.col("_kind").asc(), F.col("trade_id").desc())
          .rowsBetween(Window.unboundedPreceding, 0))
    scanned = (u.withColumn("_f", F.last(hit, ignorenulls=True).over(wf))
                .withColumn("_b", F.last(hit, ignorenulls=True).over(wb)).filter(F.col("_kind") == 1))

    summary = summary or bucket_summary(trades, bucket_seconds)
    edge = summary.select("symbol", F.col("bucket").alias("_bk"), F.col("first").alias("_ef"), F.col("last").alias("_eb"))
    struct_type = edge.schema["_ef"].dataType
    marks = probe_buckets.select("symbol", "_bk", F.lit(None).cast(struct_type).alias("_ef"),
                                 F.lit(None).cast(struct_type).alias("_eb"), F.lit(1).alias("_mk"))
    seq = edge.withColumn("_mk", F.lit(0)).unionByName(marks)
    later = Window.partitionBy("symbol").orderBy(F.col("_bk").desc(), F.col("_mk").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("symbol").orderBy(F.col("_bk").asc(), F.col("_mk").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    fill = (seq.withColumn("_ff", F.last("_ef", ignorenulls=True).over(later))
               .withColumn("_fb", F.last("_eb", ignorenulls=True).over(earlier))
               .filter(F.col("_mk") == 1).select("symbol", "_bk", "_ff", "_fb"))
    out = scanned.join(fill, ["symbol", "_bk"], "left")
    f = F.coalesce(F.col("_f"), F.col("_ff"))
    b = F.coalesce(F.col("_b"), F.col("_fb"))
    return out.select("probe_id", "symbol", F.col("_t").alias("target_time"),
                      f["trade_id"].alias("f_id"), f["trade_time"].alias("f_t"),
                      b["trade_id"].alias("b_id"), b["trade_time"].alias("b_t"))


def nearest(trades: DataFrame, probes: DataFrame, bucket_seconds: int = BUCKET_SECONDS,
            summary: DataFrame | None = None) -> DataFrame:
    """The trade closest in time to each probe, ties to the lower ID; only for
    probes whose forward lookup finds a trade. ``diff_ms = trade - target``."""
    j = _both_ways(trades, probes, bucket_seconds, summary)
    df_ = F.abs(_diff_micros("f_t", "target_time"))
    db_ = F.abs(_diff_micros("b_t", "target_time"))
    take_b = F.col("b_id").isNotNull() & ((db_ < df_) | ((db_ == df_) & (F.col("b_id") < F.col("f_id"))))
    tid = F.when(F.col("f_id").isNull(), F.lit(None)).when(take_b, F.col("b_id")).otherwise(F.col("f_id"))
    tt = F.when(F.col("f_id").isNull(), F.lit(None)).when(take_b, F.col("b_t")).otherwise(F.col("f_t"))
    out = j.select("probe_id", "symbol", "target_time", tid.alias("trade_id"), tt.alias("_tt"))
    diff_ms = F.floor(_diff_micros("_tt", "target_time") / F.lit(1000)).cast("bigint")
    return out.select("probe_id", "symbol", "target_time", "trade_id", diff_ms.alias("diff_ms"))


def around(trades: DataFrame, probes: DataFrame, before: int = 5, after: int = 5,
           bucket_seconds: int = BUCKET_SECONDS, summary: DataFrame | None = None) -> DataFrame:
    """The ``before + after + 1`` trades nearest each probe, ranked by
    (|trade_time - target|, trade_id), with the signed offset in seconds
    rounded half-even to 2 places. Probes without a forward match give none.

    Trades are numbered per symbol in (time, ID) order from per-bucket counts
    (``_base``, trades in earlier buckets) plus a running count inside the
    bucket. One scan of probes with the trades of their nearby buckets gives
    both the trade numbers and each probe's forward-match number ``s0``
    (trades before the target, plus one). The k nearest lie among positions
    ``s0 - k .. s0 + k - 1``, which each probe equi-joins. A non-empty bucket
    holds at least one trade, so those positions lie within k non-empty
    buckets on either side of the probe's bucket: only those are scanned.
    """
    k = before + after + 1
    t = trades.select("symbol", "trade_id", "trade_time", "price", "qty").withColumn(
        "_bk", _bucket("trade_time", bucket_seconds))
    p = probes.select("probe_id", "symbol", "target_time").withColumn("_bk", _bucket("target_time", bucket_seconds))

    buckets, at_probe = _numbered_buckets(summary or bucket_summary(trades, bucket_seconds), probes, bucket_seconds)
    near = _within(buckets, at_probe, k)

    tn = t.join(near, ["symbol", "_bk"], "left_semi").join(buckets.select("symbol", "_bk", "_base"), ["symbol", "_bk"])
    pn = p.join(at_probe, ["symbol", "_bk"])
    u = (tn.select("symbol", "_bk", "_base", F.col("trade_time").alias("_t"), F.lit(1).alias("_kind"), "trade_id",
                   "price", "qty", F.lit(None).cast("bigint").alias("probe_id"),
                   F.lit(None).cast("bigint").alias("_total"))
         .unionByName(pn.select("symbol", "_bk", "_base", F.col("target_time").alias("_t"), F.lit(0).alias("_kind"),
                                F.lit(None).cast("bigint").alias("trade_id"), F.lit(None).cast(t.schema["price"].dataType)
                                .alias("price"), F.lit(None).cast(t.schema["qty"].dataType).alias("qty"),
                                "probe_id", "_total")))
    # Probes sort before trades of their own time: those come at or after them.
    ws = (Window.partitionBy("symbol", "_bk").orderBy("_t", "_kind", "trade_id")
          .rowsBetween(Window.unboundedPreceding, 0))
    # Backwards, trades of one time count from the highest ID down, so that the
    # positions next to the target hold the lowest IDs there too.
    wb = (Window.partitionBy("symbol", "_bk").orderBy("_t", "_kind", F.desc("trade_id"))
          .rowsBetween(Window.unboundedPreceding, 0))
    scanned = u.withColumn("_cnt", F.sum("_kind").over(ws)).withColumn("_back", F.sum("_kind").over(wb))
    numbered = scanned.filter(F.col("_kind") == 1).select(
        "symbol", F.explode(F.array(
            F.struct(F.lit(True).alias("_ahead"), (F.col("_base") + F.col("_cnt")).alias("seq")),
            F.struct(F.lit(False).alias("_ahead"), (F.col("_base") + F.col("_back")).alias("seq")))).alias("_at"),
        "trade_id", F.col("_t").alias("trade_time"), "price", "qty").select("*", "_at._ahead", "_at.seq").drop("_at")
    starts = scanned.filter(F.col("_kind") == 0).select(
        "probe_id", "symbol", F.col("_t").alias("target_time"), (F.col("_base") + F.col("_cnt") + 1).alias("_s0"),
        "_total").filter(F.col("_s0") <= F.col("_total"))
    cand = starts.select("probe_id", "symbol", "target_time",
                         F.explode(F.sequence(F.col("_s0") - k, F.col("_s0") + k - 1)).alias("seq"),
                         "_s0").withColumn("_ahead", F.col("seq") >= F.col("_s0")).drop("_s0")
    j = cand.join(numbered, ["symbol", "_ahead", "seq"])
    dist = F.abs(_diff_micros("trade_time", "target_time"))
    wr = Window.partitionBy("probe_id").orderBy(dist, F.col("trade_id"))
    top = j.withColumn("_r", F.row_number().over(wr)).filter(F.col("_r") <= k)
    secs = (_diff_micros("trade_time", "target_time").cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(26,6)")
    return top.select("probe_id", "trade_id", "trade_time", "price", "qty",
                      F.bround(secs, 2).cast("decimal(12,2)").alias("offset_s"))


def with_latest_price(points: DataFrame, trades: DataFrame, key: str, time: str, name: str,
                      bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``points`` with the price of the latest trade of symbol ``key`` at or before
    ``time``, as ``name``: the highest ID among trades of one time; trades without a
    price are passed over. Null when there is none.

    Points ride along in the same bucket windows as the trades. A point before its
    bucket's first trade takes the closing price of the last bucket that has one."""
    priced = trades.filter(F.col("price").isNotNull() & F.col("trade_time").isNotNull()).select(
        F.col("symbol").alias("_symbol"), F.col("trade_time").alias("_t"), F.col("trade_id").alias("_id"),
        F.col("price").alias("_price"), _bucket("trade_time", bucket_seconds).alias("_bk"))
    own = points.withColumn("_symbol", F.col(key)).withColumn("_t", F.col(time)).withColumn("_bk", _bucket(time, bucket_seconds))
    asked = own.select("_symbol", "_bk").distinct()
    scanned = priced.join(asked, ["_symbol", "_bk"], "left_semi")  # only buckets with a point are sorted
    both = scanned.withColumn("_point", F.lit(0)).unionByName(own.withColumn("_point", F.lit(1)), allowMissingColumns=True)
    # Trades of a point's own time come before it.
    so_far = Window.partitionBy("_symbol", "_bk").orderBy("_t", "_point", "_id").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_here", F.last("_price", ignorenulls=True).over(so_far)).filter("_point = 1")

    close = priced.groupBy("_symbol", "_bk").agg(F.max(F.struct("_t", "_id", "_price"))["_price"].alias("_close"))
    earlier = Window.partitionBy("_symbol").orderBy("_bk", F.col("_close").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    # A bucket's points are ordered before its own closing price.
    before = (close.unionByName(asked, allowMissingColumns=True)
              .withColumn("_before", F.last("_close", ignorenulls=True).over(earlier)).filter("_close is null")
              .select("_symbol", "_bk", "_before"))
    return found.join(before, ["_symbol", "_bk"], "left").select(
        *points.columns, F.coalesce("_here", "_before").alias(name))
