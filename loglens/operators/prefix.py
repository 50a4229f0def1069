"""Exact chronological prefixes without a global sort.

A prefix is the first K rows in (ts ascending, null ts last; id ascending)
order. A ``row_number`` over the whole table would put every row in one task, and
a sort moves every row; neither is needed. Instead the K-th key is located by
histogram refinement: each round counts rows per bucket of the current key range
(one aggregation that returns at most ``BUCKETS`` rows per target) and narrows to
the bucket holding the target rank. Rounds first narrow on the time, then on the
id among rows sharing that time. The data is only filtered and counted; the
prefix itself is then a plain filter ``key < boundary``.

Rows sharing a full key are re-sent copies of one record (equal id means equal
row), so at the boundary only a count of copies is needed, never an order among
them. Several prefix lengths are located in the same rounds.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from loglens.functions.times import ntz_micros

BUCKETS = 8192
KEY_TIME = "_key_time"
KEY_ID = "_key_id"


@dataclass(frozen=True)
class Boundary:
    """The key of the last kept row, the number of rows strictly before that key
    (``below``) and how many rows share it (``copies``). ``time`` is None for a
    boundary among rows without a time."""

    time: int | None
    id: int
    below: int
    copies: int


def key_columns(df: DataFrame, id_col: str) -> DataFrame:
    return df.withColumn(KEY_TIME, ntz_micros(F.col("ts"))).withColumn(KEY_ID, F.col(id_col).cast("bigint"))


def _bucket(name: str, lo: int, hi: int, width: int) -> Column:
    """Bucket of ``col`` within [lo, hi]. Exact long arithmetic while the range
    fits; beyond that a double, which is still monotone in ``col``, and only
    monotonicity matters: each bucket is reported with its true min and max."""
    if hi - lo < 2**62:
        return F.expr(f"(`{name}` - ({lo})) div ({width})")
    return F.floor((F.col(name).cast("double") - F.lit(float(lo))) / F.lit(float(width))).cast("bigint")


@dataclass
class _Target:
    key: str            # the column being narrowed: time, or id at a fixed time
    at_time: object     # for the id phase: the time value, or None for rows without a time
    lo: int
    hi: int
    below: int


def _prune(t: _Target, lo: int, hi: int) -> Column:
    """The same range on the raw ``ts`` column, which the Parquet reader can use
    to skip row groups."""
    if t.key == KEY_TIME:
        return F.col("ts").between(time_literal(lo), time_literal(hi))
    if t.at_time is None:
        return F.col("ts").isNull()
    return F.col("ts") == time_literal(t.at_time)


def _scope(t: _Target) -> Column:
    if t.key == KEY_TIME:
        return F.col(KEY_TIME).isNotNull()
    if t.at_time is None:
        return F.col(KEY_TIME).isNull()
    return F.col(KEY_TIME) == F.lit(t.at_time)


def _refine(keyed: DataFrame, targets: dict[int, _Target], missed: set | None = None) -> dict[int, Boundary]:
    """Narrows every target rank to one (time, id) key, all targets in the same
    rounds. A round is one aggregation returning at most ``BUCKETS`` rows per
    distinct range. A target whose rank is not inside its starting range is
    added to ``missed`` (when given) instead of failing."""
    state = dict(targets)
    done: dict[int, Boundary] = {}
    while state:
        ranges: dict[tuple, list[int]] = {}
        for q, t in state.items():
            ranges.setdefault((t.key, t.at_time, t.lo, t.hi), []).append(q)
        keys = list(ranges)
        cases, inside_any = [], None
        for j, (key, _, lo, hi) in enumerate(keys):
            first = state[ranges[keys[j]][0]]
            width = max(1, -(-(hi - lo + 1) // BUCKETS))
            inside = _prune(first, lo, hi) & _scope(first) & F.col(key).between(lo, hi)
            cases.append(F.when(inside, F.struct(F.lit(j).alias("r"), _bucket(key, lo, hi, width).alias("b"))))
            inside_any = inside if inside_any is None else (inside_any | inside)
        hist = (
            keyed.filter(inside_any)
            .select(F.explode(F.filter(F.array(*cases), lambda x: x.isNotNull())).alias("rb"), KEY_TIME, KEY_ID)
            .groupBy("rb.r", "rb.b")
            .agg(F.count(F.lit(1)).alias("n"), F.min(KEY_TIME).alias("t_lo"), F.max(KEY_TIME).alias("t_hi"),
                 F.min(KEY_ID).alias("i_lo"), F.max(KEY_ID).alias("i_hi"))
            .collect()
        )
        per_range: dict[int, list] = {}
        for row in hist:
            per_range.setdefault(row["r"], []).append(row)
        next_state = {}
        for j, key in enumerate(keys):
            buckets = sorted(per_range.get(j, []), key=lambda r: r["b"])
            for q in ranges[key]:
                t = state[q]
                below = t.below
                for row in buckets:
                    if q < below + row["n"]:
                        time_value = row["t_lo"] if t.key == KEY_TIME else t.at_time
                        if t.key == KEY_TIME and row["t_lo"] != row["t_hi"]:
                            next_state[q] = _Target(KEY_TIME, None, row["t_lo"], row["t_hi"], below)
                        elif row["i_lo"] != row["i_hi"]:
                            next_state[q] = _Target(KEY_ID, time_value, row["i_lo"], row["i_hi"], below)
                        else:
                            done[q] = Boundary(time_value, row["i_lo"], below, row["n"])
                        break
                    below += row["n"]
                else:
                    if missed is None:
                        raise RuntimeError("rank outside the counted rows; the input changed while it was read")
                    missed.add(q)
        state = next_state
    return done


def key_stats(df: DataFrame, id_col: str):
    """One row: n, rows with a time, time range and id range of rows without one."""
    keyed = key_columns(df, id_col)
    return keyed.agg(
        F.count(F.lit(1)).alias("n"), F.count(KEY_TIME).alias("timed"),
        F.min(KEY_TIME).alias("t_lo"), F.max(KEY_TIME).alias("t_hi"),
        F.min(F.when(F.col(KEY_TIME).isNull(), F.col(KEY_ID))).alias("u_lo"),
        F.max(F.when(F.col(KEY_TIME).isNull(), F.col(KEY_ID))).alias("u_hi"),
    ).first()


ACCURACY = 10_000


def _brackets(keyed: DataFrame, ranks: list[int], timed: int, t_lo: int, t_hi: int) -> dict[int, _Target]:
    """Starting ranges from approximate quantiles, widened by three times the
    sketch's rank error, with the exact count of rows below each range."""
    margin = 3.0 / ACCURACY
    probes = sorted({min(1.0, max(0.0, q / timed + d)) for q in ranks for d in (-margin, margin)})
    values = keyed.filter(F.col(KEY_TIME).isNotNull()).agg(
        F.percentile_approx(KEY_TIME, probes, ACCURACY).alias("v")).first()["v"]
    at = dict(zip(probes, values))
    ranges = {}
    for q in ranks:
        lo = t_lo if q / timed - margin <= 0 else at[max(0.0, q / timed - margin)]
        hi = t_hi if q / timed + margin >= 1 else at[min(1.0, q / timed + margin)]
        ranges[q] = (int(lo), int(hi))
    below = keyed.agg(*[F.count_if(F.col(KEY_TIME) < F.lit(lo)).alias(f"b{q}") for q, (lo, _) in ranges.items()]).first()
    return {q: _Target(KEY_TIME, None, lo, hi, below[f"b{q}"]) for q, (lo, hi) in ranges.items()}


def locate(df: DataFrame, id_col: str, ranks: list[int], stats=None) -> dict[int, Boundary]:
    """The boundary key for each 0-based rank in (ts, null last; id) order;
    ``stats`` is ``key_stats(df, id_col)`` when the caller already has it.

    Timed ranks start from a bracket around their approximate quantile; a rank
    the bracket misses (never expected, but possible in principle) is searched
    again from the full time range, so the answer is always exact."""
    stats = stats or key_stats(df, id_col)
    keyed = key_columns(df, id_col)
    timed = stats["timed"]
    in_time = [q for q in ranks if q < timed]
    targets = _brackets(keyed, in_time, timed, stats["t_lo"], stats["t_hi"]) if in_time else {}
    for q in ranks:
        if q >= timed:
            targets[q] = _Target(KEY_ID, None, stats["u_lo"], stats["u_hi"], timed)
    missed: set[int] = set()
    found = _refine(keyed, targets, missed)
    if missed:
        retry = {q: _Target(KEY_TIME, None, stats["t_lo"], stats["t_hi"], 0) for q in missed}
        found.update(_refine(keyed, retry))
    return found


def time_literal(micros: int) -> Column:
    """TIMESTAMP_NTZ literal for microseconds since 1970-01-01 00:00:00."""
    value = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def before(b: Boundary, id_col: str) -> Column:
    """Rows strictly before the boundary key, compared on the table's own ``ts``
    and id columns against literals (so the comparison is cheap and pushable)."""
    t, i = F.col("ts"), F.col(id_col)
    if b.time is None:
        return t.isNotNull() | (i < F.lit(b.id))
    bt = time_literal(b.time)
    return t.isNotNull() & ((t < bt) | ((t == bt) & (i < F.lit(b.id))))


def at(b: Boundary, id_col: str) -> Column:
    t = F.col("ts").isNull() if b.time is None else (F.col("ts") == time_literal(b.time))
    return t & (F.col(id_col) == F.lit(b.id))


def prefix_length(n: int, fraction: Fraction) -> int:
    """``max(1, floor(n * fraction))`` rows, none of an empty table."""
    return 0 if n == 0 else max(1, (n * fraction.numerator) // fraction.denominator)


def chronological_prefix(df: DataFrame, id_col: str, fraction: Fraction | float = Fraction(4, 5)) -> DataFrame:
    """The earliest ``max(1, floor(n * fraction))`` rows in (ts, null last; id)
    order, all columns. Copies at the boundary are taken as many times as the
    prefix needs; they are identical rows, so any of them will do."""
    fraction = Fraction(fraction).limit_denominator(1_000_000)
    stats = key_stats(df, id_col)
    k = prefix_length(stats["n"], fraction)
    if k == 0:
        return df.filter(F.lit(False))
    b = locate(df, id_col, [k - 1], stats)[k - 1]
    head = df.filter(before(b, id_col))
    take = k - b.below
    # ``take`` copies of the boundary record: its one row comes back as literals and
    # a distributed range repeats it, so no task holds more than a slice of copies
    row = df.filter(at(b, id_col)).limit(1).first()
    copies = df.sparkSession.range(0, take, 1, max(1, take // 1_000_000)).select(
        *[_literal(row[f.name], f.dataType).alias(f.name) for f in df.schema.fields])
    return head.unionByName(copies)


def _literal(value, data_type) -> Column:
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, TimestampNTZType):
        return F.lit(value.isoformat(sep=" ")).cast(data_type)
    return F.lit(value).cast(data_type)


CHRONOLOGICAL_PREFIX_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (ORDER BY ts ASC NULLS LAST, log_id ASC) AS rn FROM fw_log)
WHERE rn <= CASE WHEN (SELECT count(*) FROM fw_log) = 0 THEN 0
                 ELSE greatest(1, (SELECT count(*) FROM fw_log) * 4 // 5) END
"""
