"""Worker liveness from registration and heartbeat events.

Rules: a worker's first registration fixes ``registered_at`` and its
capacities.  Heartbeats count from ``registered_at`` on.  Sweeps run at every
multiple of ``sweep`` since the epoch; at sweep ``s`` a worker is evicted when
``s - L(s) > timeout``, where ``L(s)`` is its latest heartbeat at or before
``s`` (the epoch if none), and an event exactly at a sweep is applied before
it.  So a gap of exactly ``timeout`` survives and a worker that never beats is
evicted at its first sweep.

A single worker may produce a large share of all heartbeats, so nothing here
windows over one worker's full history: successors are found by an equi-join
on (worker, short time bucket), and per-sweep counts use a two-level prefix
sum (per-day windows plus a small table of day offsets).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsignal.functions.time import utc_hour
from logsignal.session import materialize

SWEEP_SECONDS = 15
TIMEOUT_SECONDS = 15
MAX_BROADCAST_WORKERS = 1_000_000


def _micros(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def registrations(events: DataFrame) -> DataFrame:
    """First registration per worker: registered_at, memory and cores of that row.

    Ties at the earliest time take the smallest memory, then the smallest
    cores, nulls last.  ``min`` over a struct combines map-side.
    """
    regs = events.where(F.col("kind") == "register")
    first = F.min(F.struct(
        F.col("ts"), F.col("memory").isNull(), F.col("memory"), F.col("cores").isNull(), F.col("cores")))
    return (regs.groupBy("entity_id").agg(first.alias("r"))
            .select("entity_id", F.col("r.ts").alias("registered_at"),
                    F.col("r.memory").alias("memory"), F.col("r.cores").alias("cores")))


def _bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_WORKERS) -> DataFrame:
    """Broadcast a per-worker table once its row count is checked; else join by shuffle (AQE splits skew)."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def registered_heartbeats(events: DataFrame, regs: DataFrame) -> DataFrame:
    """Distinct heartbeats (entity_id, ts) of registered workers at or after registration."""
    beats = events.where(F.col("kind") == "heartbeat").select("entity_id", "ts").distinct()
    reg = _bounded(regs.select("entity_id", "registered_at"))
    return (beats.join(reg, "entity_id")
            .where(F.col("ts") >= F.col("registered_at"))
            .select("entity_id", "ts"))


def last_heartbeats(events: DataFrame) -> DataFrame:
    """Per registered worker: registered_at, heartbeat count and latest heartbeat (null if none)."""
    regs = registrations(events)
    beats = registered_heartbeats(events, regs)
    per = beats.groupBy("entity_id").agg(F.count(F.lit(1)).alias("heartbeats"), F.max("ts").alias("last_heartbeat"))
    return (regs.join(per, "entity_id", "left")
            .select("entity_id", "registered_at",
                    F.coalesce("heartbeats", F.lit(0)).cast("long").alias("heartbeats"), "last_heartbeat"))


def _first_sweep_at_or_after(ts: Column, sweep_us: int) -> Column:
    us = _micros(ts)
    return F.timestamp_micros((F.floor((us + (sweep_us - 1)) / sweep_us) * sweep_us).cast("long"))


def _due_after(ts: Column, sweep_us: int, timeout_us: int) -> Column:
    """First sweep strictly after ``ts + timeout``."""
    us = _micros(ts) + timeout_us
    return F.timestamp_micros(((F.floor(us / sweep_us) + 1) * sweep_us).cast("long"))


def evictions(events: DataFrame, sweep_s: int = SWEEP_SECONDS, timeout_s: int = TIMEOUT_SECONDS,
              regs: DataFrame | None = None) -> DataFrame:
    """Per registered worker: registered_at, last_seen and the sweep that evicts it.

    Every heartbeat ``h`` is a probe due at the first sweep after
    ``h + timeout``; the registration ``r`` is a probe due at the first sweep
    at or after ``r``.  A probe is covered when a heartbeat ``g`` arrives in
    ``(h, due]`` (``[r, due]`` for the registration), and the earliest
    uncovered due time is the eviction.  Coverage windows are shorter than
    ``timeout + sweep``, so with heartbeats placed in their own and the
    previous bucket of that width, one anti-join on (worker, bucket) finds
    the uncovered probes; no window runs over a worker's history.
    """
    sweep_us, timeout_us = sweep_s * 1_000_000, timeout_s * 1_000_000
    width_us = sweep_us + timeout_us
    regs = registrations(events) if regs is None else regs
    beats = registered_heartbeats(events, regs)

    def bucket(c: str) -> Column:
        return F.floor(_micros(c) / width_us)

    beat_probes = beats.select("entity_id", F.col("ts").alias("h"),
                               _due_after(F.col("ts"), sweep_us, timeout_us).alias("due"),
                               F.lit(False).alias("inclusive"))
    reg_probes = regs.select("entity_id", F.col("registered_at").alias("h"),
                             _first_sweep_at_or_after(F.col("registered_at"), sweep_us).alias("due"),
                             F.lit(True).alias("inclusive"))
    probes = beat_probes.unionByName(reg_probes).withColumn("bucket", bucket("h"))
    targets = beats.select(F.col("entity_id").alias("t_entity"), F.col("ts").alias("g"),
                           F.explode(F.array(bucket("ts"), bucket("ts") - 1)).alias("t_bucket"))
    covers = ((F.col("entity_id") == F.col("t_entity")) & (F.col("bucket") == F.col("t_bucket"))
              & ((F.col("g") > F.col("h")) | (F.col("inclusive") & (F.col("g") == F.col("h"))))
              & (F.col("g") <= F.col("due")))
    uncovered = probes.join(targets, covers, "left_anti")
    last_seen = F.when(~F.col("inclusive"), F.col("h"))
    earliest = F.min_by(F.struct(F.col("due").alias("evicted_at"), last_seen.alias("last_seen")), F.col("due"))
    chosen = uncovered.groupBy("entity_id").agg(earliest.alias("e"))
    return (chosen.join(_bounded(regs.select("entity_id", "registered_at")), "entity_id")
            .select("entity_id", "registered_at", F.col("e.last_seen").alias("last_seen"),
                    F.col("e.evicted_at").alias("evicted_at")))


def prefix_sums(df: DataFrame, order_col: str, values: list[str], chunk: Column) -> DataFrame:
    """Running sums of ``values`` in ``order_col`` order, computed in two levels.

    Rows are summed within chunks by a window partitioned by chunk; chunk
    totals (one row per chunk) get their own running sum, which is added back.
    No window ever holds more than one chunk.
    """
    rows = df.withColumn("_chunk", chunk)
    within = Window.partitionBy("_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.select("*", *[F.sum(v).over(within).alias(f"_local_{v}") for v in values])
    totals = rows.groupBy("_chunk").agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_chunk", *[F.coalesce(F.sum(f"_total_{v}").over(before), F.lit(0)).alias(f"_off_{v}")
                                        for v in values])
    out = local.join(F.broadcast(offsets), "_chunk")
    return out.select(*df.columns, *[(F.col(f"_local_{v}") + F.col(f"_off_{v}")).alias(f"cum_{v}") for v in values])


def live_per_sweep(spark: SparkSession, events: DataFrame, sweep_s: int = SWEEP_SECONDS,
                   timeout_s: int = TIMEOUT_SECONDS) -> DataFrame:
    """Per sweep from the last one at or before the first registration to the last eviction.

    ``live`` counts workers with ``registered_at <= sweep < evicted_at``;
    ``memory_mb`` and ``cores`` sum their first-registration capacities
    (nulls as 0).  Each worker adds +1 at its first sweep and -1 at its
    eviction; a prefix sum over the sweep grid turns those steps into counts.
    The per-worker tables (registrations, evictions) are checkpointed once,
    since both the grid bounds and the counts read them.
    """
    sweep_us = sweep_s * 1_000_000
    regs = materialize(registrations(events))
    ev = materialize(evictions(events, sweep_s, timeout_s, regs=regs))
    caps = regs.select("entity_id", "memory", "cores")
    life = (ev.join(caps, "entity_id")
            .select(F.floor((_micros("registered_at") + sweep_us - 1) / sweep_us).alias("start_i"),
                    F.floor(_micros("evicted_at") / sweep_us).alias("end_i"),
                    F.coalesce(F.col("memory"), F.lit(0)).cast("long").alias("mem"),
                    F.coalesce(F.col("cores"), F.lit(0)).cast("long").alias("cpu"),
                    F.floor(_micros("registered_at") / sweep_us).alias("reg_floor_i")))
    steps = (life.select(F.col("start_i").alias("i"), F.lit(1).cast("long").alias("d_live"),
                         F.col("mem").alias("d_mem"), F.col("cpu").alias("d_cpu"))
             .unionByName(life.select(F.col("end_i").alias("i"), F.lit(-1).cast("long").alias("d_live"),
                                      (-F.col("mem")).alias("d_mem"), (-F.col("cpu")).alias("d_cpu")))
             .groupBy("i").agg(F.sum("d_live").alias("d_live"), F.sum("d_mem").alias("d_mem"),
                               F.sum("d_cpu").alias("d_cpu")))
    bounds = life.agg(F.min("reg_floor_i").alias("lo"), F.max("end_i").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        schema = "sweep timestamp, live bigint, memory_mb bigint, cores bigint"
        return spark.createDataFrame([], schema)
    grid = spark.range(int(bounds["lo"]), int(bounds["hi"]) + 1).withColumnRenamed("id", "i")
    filled = (grid.join(steps, "i", "left")
              .select("i", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("d_live", "d_mem", "d_cpu")]))
    per_day = 86400 // sweep_s
    summed = prefix_sums(filled, "i", ["d_live", "d_mem", "d_cpu"], F.floor(F.col("i") / per_day))
    return summed.select(F.timestamp_micros((F.col("i") * sweep_us).cast("long")).alias("sweep"),
                         F.col("cum_d_live").alias("live"), F.col("cum_d_mem").alias("memory_mb"),
                         F.col("cum_d_cpu").alias("cores"))


def heartbeat_gaps(events: DataFrame) -> DataFrame:
    """Time between successive heartbeats of each worker (registration not required).

    Predecessors are found within (worker, hour) by a window; the first
    heartbeat of each hour takes the latest heartbeat of the worker's earlier
    hours from a per-(worker, hour) table, so a busy worker is split by hour.
    """
    beats = (events.where(F.col("kind") == "heartbeat").select("entity_id", "ts").distinct()
             .withColumn("hour", utc_hour("ts")))
    in_hour = Window.partitionBy("entity_id", "hour").orderBy("ts")
    local = beats.withColumn("prev_local", F.lag("ts").over(in_hour))
    hourly = beats.groupBy("entity_id", "hour").agg(F.max("ts").alias("hour_max"))
    earlier = Window.partitionBy("entity_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hourly.select("entity_id", "hour", F.max("hour_max").over(earlier).alias("prev_hour"))
    joined = local.join(carried, ["entity_id", "hour"])
    prev = F.coalesce(F.col("prev_local"), F.col("prev_hour"))
    return (joined.where(prev.isNotNull())
            .select("entity_id", "ts", prev.alias("prev_ts"),
                    ((_micros("ts") - _micros(prev)) / 1e6).alias("gap_s")))


def registry(events: DataFrame) -> DataFrame:
    """The worker registry: first registration with capacities, heartbeat count and latest heartbeat."""
    caps = registrations(events).select("entity_id", "memory", "cores")
    return (last_heartbeats(events).join(caps, "entity_id")
            .select("entity_id", "registered_at", "memory", "cores", "heartbeats", "last_heartbeat"))


def uptime(events: DataFrame) -> DataFrame:
    """Seconds from registration to eviction and the heartbeat rate over that lifetime."""
    ev = evictions(events)
    beats = last_heartbeats(events).select("entity_id", "heartbeats")
    alive_s = (_micros("evicted_at") - _micros("registered_at")) / 1e6
    return (ev.join(beats, "entity_id")
            .select("entity_id", "registered_at", "evicted_at", alive_s.alias("alive_s"), "heartbeats",
                    F.when(alive_s > 0, F.col("heartbeats") / (alive_s / 60.0)).alias("beats_per_minute")))
