"""Replay of the run schedule over the change log.

Runs happen every day at 00:00, 05:00, 10:00, 15:00 and 20:00 UTC; the run
at t covers changes with t - 18 h <= create_date <= t - 11.5 h.  The runs
covering a change are found per row from the ticks of two days, as an
array: one or two runs, never a join against a calendar table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hours of the day at which scheduled runs start, UTC.
RUN_HOURS = (0, 5, 10, 15, 20)
WINDOW_START_LAG_US = 18 * 3600 * 1_000_000
WINDOW_END_LAG_US = 41_400 * 1_000_000
DAY_US = 86_400 * 1_000_000
HOUR_US = 3_600 * 1_000_000


def covering_runs_us(create_date: Column) -> Column:
    """Epoch microseconds of every run whose window covers ``create_date``."""
    c = F.unix_micros(create_date)
    lower = c + F.lit(WINDOW_END_LAG_US)
    upper = c + F.lit(WINDOW_START_LAG_US)
    day = F.floor(lower / F.lit(DAY_US)).cast("bigint") * F.lit(DAY_US)
    offsets = [h * HOUR_US for h in RUN_HOURS] + [DAY_US + h * HOUR_US for h in RUN_HOURS]
    ticks = F.transform(F.array(*[F.lit(o).cast("bigint") for o in offsets]), lambda o: day + o)
    return F.filter(ticks, lambda t: (t >= lower) & (t <= upper))


def previous_run_us(run_us: Column) -> Column:
    """The scheduled run just before ``run_us``: 4 h before midnight, else 5 h."""
    hour = F.floor(F.pmod(run_us, F.lit(DAY_US)) / F.lit(HOUR_US))
    return F.when(hour == 0, run_us - 4 * HOUR_US).otherwise(run_us - 5 * HOUR_US)


def replay_windows(changes: DataFrame) -> DataFrame:
    """One row per change row and per run covering it; repeats repeat."""
    c = changes.where(F.col("create_date").isNotNull())
    return c.select("tpt_id_key", "create_date", "loaded_at",
                    F.explode(covering_runs_us(F.col("create_date"))).alias("_run")) \
        .select("tpt_id_key", "create_date", "loaded_at",
                F.timestamp_micros("_run").alias("run_ts"))


def _seen_runs(loaded_at: Column, runs: Column) -> Column:
    loaded = F.unix_micros(loaded_at)
    return F.filter(runs, lambda t: t >= loaded)


def missed_changes(changes: DataFrame) -> DataFrame:
    """Change rows that arrived after the last run covering them had run."""
    c = changes.where(F.col("create_date").isNotNull()) \
        .withColumn("_runs", covering_runs_us(F.col("create_date")))
    missed = c.where(F.size(_seen_runs(F.col("loaded_at"), F.col("_runs"))) == 0)
    last = F.array_max("_runs")
    return missed.select(
        "tpt_id_key", "create_date", "loaded_at",
        F.timestamp_micros(last).alias("last_run"),
        ((F.unix_micros("loaded_at") - last) / F.lit(float(HOUR_US))).alias("hours_late"))


def scoring_latency(changes: DataFrame) -> DataFrame:
    """Delay from edit to the first run that sees it, by UTC hour of the edit."""
    c = changes.where(F.col("create_date").isNotNull())
    first = F.array_min(_seen_runs(F.col("loaded_at"), covering_runs_us(F.col("create_date"))))
    micros = F.unix_micros("create_date")
    lat = c.select(
        F.floor(F.pmod(micros, F.lit(DAY_US)) / F.lit(HOUR_US)).cast("int").alias("hour"),
        ((first - micros) / F.lit(float(HOUR_US))).alias("latency")).where(
        F.col("latency").isNotNull())
    return lat.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n"), F.min("latency").alias("min_hours"),
        F.avg("latency").alias("avg_hours"), F.max("latency").alias("max_hours"))


def window_overlap_cost(changes: DataFrame) -> DataFrame:
    """Per run: rows and keys it sees, and keys the run before it also saw.

    Rows without a key count as seen rows only; a run that sees no others is left out.

    Distinct (run, key) pairs are shuffled on both columns, so even a key
    that dominates the log is spread over all the runs that see it.
    """
    c = changes.where(F.col("create_date").isNotNull())
    seen = c.select("tpt_id_key", F.explode(_seen_runs(
        F.col("loaded_at"), covering_runs_us(F.col("create_date")))).alias("run_us"))
    pairs = seen.groupBy("run_us", "tpt_id_key").agg(F.count(F.lit(1)).alias("rows"))
    prior = pairs.select(F.col("tpt_id_key"), F.col("run_us").alias("_prev_us")) \
        .withColumn("_hit", F.lit(1))
    marked = pairs.withColumn("_prev_us", previous_run_us(F.col("run_us"))) \
        .join(prior, ["tpt_id_key", "_prev_us"], "left")
    return marked.groupBy("run_us").agg(
        F.sum("rows").alias("rows_seen"),
        F.count("tpt_id_key").alias("keys"),
        F.count("_hit").alias("repeated_keys"),
    ).where("keys > 0").select(F.timestamp_micros("run_us").alias("run_ts"), "rows_seen", "keys", "repeated_keys")


# Reference SQL (DuckDB dialect, UTC session): every change row against the
# ten candidate runs of its day and the next, kept when the window covers it.

_RUNS_CTE = """
WITH c AS (SELECT *, row_number() OVER () AS rid FROM change_log WHERE create_date IS NOT NULL),
h(o) AS (VALUES (0), (5), (10), (15), (20), (24), (29), (34), (39), (44)),
r AS (SELECT c.*, date_trunc('day', c.create_date + INTERVAL 41400 SECOND) + to_hours(h.o)
                  AS run_ts
      FROM c, h),
cov AS (SELECT * FROM r WHERE run_ts BETWEEN create_date + INTERVAL 41400 SECOND
                                         AND create_date + INTERVAL 18 HOUR)
"""

REPLAY_WINDOWS_SQL = _RUNS_CTE + """
SELECT tpt_id_key, create_date, loaded_at, run_ts FROM cov
"""

MISSED_CHANGES_SQL = _RUNS_CTE + """
SELECT any_value(tpt_id_key) AS tpt_id_key, any_value(create_date) AS create_date,
       any_value(loaded_at) AS loaded_at, max(run_ts) AS last_run,
       (epoch_us(any_value(loaded_at)) - epoch_us(max(run_ts))) / 3600000000.0 AS hours_late
FROM cov GROUP BY rid HAVING NOT bool_or(loaded_at <= run_ts)
"""

SCORING_LATENCY_SQL = _RUNS_CTE + """,
first AS (SELECT rid, any_value(create_date) AS create_date, min(run_ts) AS first_run
          FROM cov WHERE loaded_at <= run_ts GROUP BY rid)
SELECT CAST(hour(create_date) AS INTEGER) AS hour, count(*) AS n,
       min(lat) AS min_hours, avg(lat) AS avg_hours, max(lat) AS max_hours
FROM (SELECT create_date, (epoch_us(first_run) - epoch_us(create_date)) / 3600000000.0 AS lat
      FROM first) GROUP BY 1
"""

WINDOW_OVERLAP_COST_SQL = _RUNS_CTE + """,
seen AS (SELECT run_ts, tpt_id_key FROM cov WHERE loaded_at <= run_ts),
pairs AS (SELECT DISTINCT run_ts, tpt_id_key FROM seen)
SELECT p.run_ts, (SELECT count(*) FROM seen s WHERE s.run_ts = p.run_ts) AS rows_seen,
       count(p.tpt_id_key) AS keys,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM pairs q WHERE q.tpt_id_key = p.tpt_id_key
           AND q.run_ts = p.run_ts - to_hours(CASE WHEN hour(p.run_ts) = 0 THEN 4 ELSE 5 END)))
         AS repeated_keys
FROM pairs p GROUP BY p.run_ts HAVING count(p.tpt_id_key) > 0
"""
