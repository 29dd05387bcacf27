"""Option-chain screening and contract resolution.

A contract screens in for a chain request when it has the request's
underlying (upper-cased) and type ('call' only when the request says exactly
'Call'), expires within ``[as_of, as_of + horizon_days]`` and has a strike in
``[price * low, price * high]``, bounds inclusive.

The screen is a band join. An equi-join on underlying and type alone would
compare every request of a popular underlying with every contract of it, so
each request is instead expanded to the periods of expiry dates and to the
few log-scale strike buckets that its window touches, and contracts are keyed
by their own period and bucket. A period is as long as a request's window, so
a request touches at most two. Log is monotonic, so every strike inside a
band falls in one of the band's buckets; the exact bounds are applied after
the equi-join. The bucket width is half the band's log width, so a request
touches at most three buckets and each contract sits in one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON_DAYS = 14
STRIKE_LOW = 0.96
STRIKE_HIGH = 1.04

SCREEN_COLUMNS = ["request_id", "source_seq", "symbol", "expiration_date", "strike_price"]
_REQUEST_ATTRS = [
    "account_id",
    "as_of_date",
    "underlying_symbol",
    "underlying_price",
    "selected_expiry",
    "selected_strike",
    "stop_loss_price",
    "entry_price",
]


def contract_type(option_type):
    """'call' when the request's option type is exactly 'Call', else 'put'."""
    return F.when(option_type == F.lit("Call"), F.lit("call")).otherwise(F.lit("put"))


def _bucket_width(low: float, high: float) -> float:
    return (math.log(high) - math.log(low)) / 2.0


# Buckets for strikes that have no logarithm: zero and below, and +inf or NaN
# (Spark orders NaN above every number). With them the bucket function is
# monotonic over all doubles, so a band's buckets are exactly those between
# the buckets of its two bounds.
_LOW_SENTINEL = -(10**6)
_HIGH_SENTINEL = 10**6
_MIN_POSITIVE = 5e-324
_MAX_FINITE = 1.7976931348623157e308


def _strike_bucket(x, width: float):
    return (
        F.when(x <= 0, F.lit(_LOW_SENTINEL))
        .when(~(x < F.lit(float("inf"))), F.lit(_HIGH_SENTINEL))
        .otherwise(F.floor(F.ln(x) / F.lit(width)))
        .cast("long")
    )


def _band_buckets(lo, hi, width: float):
    """All buckets a strike in ``[lo, hi]`` can fall in, sentinels included."""
    b_lo, b_hi = _strike_bucket(lo, width), _strike_bucket(hi, width)
    first_finite = F.lit(_MIN_POSITIVE)
    last_finite = F.lit(_MAX_FINITE)
    start = F.when(b_lo == _LOW_SENTINEL, _strike_bucket(first_finite, width)).otherwise(b_lo)
    stop = F.when(b_hi == _HIGH_SENTINEL, _strike_bucket(last_finite, width)).otherwise(b_hi)
    finite = F.when(
        (b_hi != _LOW_SENTINEL) & (b_lo != _HIGH_SENTINEL) & (start <= stop),
        F.sequence(start, stop),
    ).otherwise(F.array().cast("array<bigint>"))
    low_end = F.when(b_lo == _LOW_SENTINEL, F.array(F.lit(_LOW_SENTINEL).cast("long")))
    high_end = F.when(b_hi == _HIGH_SENTINEL, F.array(F.lit(_HIGH_SENTINEL).cast("long")))
    empty = F.array().cast("array<bigint>")
    return F.concat(F.coalesce(low_end, empty), finite, F.coalesce(high_end, empty))


def _period(date, horizon_days: int):
    """The period of expiry dates that a date is in."""
    return F.floor(F.unix_date(date) / F.lit(horizon_days + 1))


def request_windows(
    requests: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    low: float = STRIKE_LOW,
    high: float = STRIKE_HIGH,
) -> DataFrame:
    """Each request with its bounds, once for every period and strike bucket that they touch."""
    last_day = F.date_add(F.col("as_of_date"), horizon_days)
    periods = F.sequence(_period(F.col("as_of_date"), horizon_days), _period(last_day, horizon_days))
    return requests.select(
        "request_id",
        *_REQUEST_ATTRS,
        F.upper("underlying_symbol").alias("_underlying"),
        contract_type(F.col("option_type")).alias("_type"),
        (F.col("underlying_price") * F.lit(low)).alias("_lo"),
        (F.col("underlying_price") * F.lit(high)).alias("_hi"),
        last_day.alias("_last_day"),
        F.explode(periods).alias("_period"),
    ).withColumn("_bucket", F.explode(_band_buckets(F.col("_lo"), F.col("_hi"), _bucket_width(low, high))))


def screen_chains(
    requests: DataFrame,
    contracts: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    low: float = STRIKE_LOW,
    high: float = STRIKE_HIGH,
) -> DataFrame:
    """Every (request, contract row) pair that screens in.

    Returns the published columns ``request_id, source_seq, symbol,
    expiration_date, strike_price`` plus the request attributes that expiry
    and strike selection and option planning need. A contract listed twice
    gives two rows.
    """
    req = request_windows(requests, horizon_days, low, high)
    # Only contracts expiring inside some request's window can screen in. The
    # bounds are scalar subqueries over the requests, evaluated before the
    # scan, so listings outside them (expired or far-dated) are never shuffled
    # and a contract table partitioned by expiry is pruned.
    window = requests.select(
        F.struct(
            F.min("as_of_date").alias("first_day"),
            F.date_add(F.max("as_of_date"), horizon_days).alias("last_day"),
        )
    ).scalar()
    in_window = F.col("expiration_date").between(window["first_day"], window["last_day"])
    con = contracts.filter(in_window).select(
        "source_seq",
        "symbol",
        F.col("underlying_symbol").alias("_underlying"),
        F.col("type").alias("_type"),
        "expiration_date",
        _period(F.col("expiration_date"), horizon_days).alias("_period"),
        "strike_price",
        _strike_bucket(F.col("strike_price"), _bucket_width(low, high)).alias("_bucket"),
    )
    keys = ["_underlying", "_type", "_period", "_bucket"]
    in_band = F.col("strike_price").between(F.col("_lo"), F.col("_hi"))
    in_time = F.col("expiration_date").between(F.col("as_of_date"), F.col("_last_day"))
    return req.join(con, keys, "inner").filter(in_band & in_time).select(*SCREEN_COLUMNS, *_REQUEST_ATTRS)


def chain_expiries(screened: DataFrame) -> DataFrame:
    """Per request, its distinct screened expiry dates ascending (at most horizon+1)."""
    return screened.groupBy("request_id").agg(
        F.sort_array(F.collect_set("expiration_date")).alias("expirations")
    )


def _with_chosen_expiry(screened: DataFrame) -> DataFrame:
    earliest = F.min("expiration_date").over(Window.partitionBy("request_id"))
    return screened.withColumn("chosen_expiry", F.coalesce(F.col("selected_expiry"), earliest))


def candidates(screened: DataFrame) -> DataFrame:
    """Screened contracts at each request's chosen expiry.

    The chosen expiry is the request's selected expiry, or the earliest screened
    one when none is selected. Adds ``chosen_expiry``.
    """
    return _with_chosen_expiry(screened).filter(
        F.col("expiration_date") == F.col("chosen_expiry")
    )


def chain_strikes(cands: DataFrame) -> DataFrame:
    """Per request with candidates, its chosen expiry and distinct strikes ascending."""
    return cands.groupBy("request_id").agg(
        F.first("chosen_expiry").alias("expiration_date"),
        F.sort_array(F.collect_set("strike_price")).alias("strikes"),
    )


def strike_choices(screened: DataFrame) -> DataFrame:
    """Per screened request: chosen expiry, nearest strike and resolution.

    The nearest strike minimizes ``|strike - price|`` among the candidates,
    ties going to the lower strike. The chosen strike is the selected one, or
    the nearest; it resolves to its first listing in source order, or to
    nothing when not listed. Every choice is the least of its listings in some
    order that starts with the expiry. So each task first reduces its listings to
    one row for each request, and only those rows are shuffled.
    """
    expiry, strike = F.col("expiration_date"), F.col("strike_price")
    # Of a request without a selected expiry, only the earliest one counts in the end.
    is_cand = F.col("selected_expiry").isNull() | (expiry == F.col("selected_expiry"))
    distance = F.abs(strike - F.col("underlying_price")).alias("distance")
    listing = F.struct("source_seq", "symbol").alias("listing")
    per_request = screened.groupBy("request_id").agg(
        F.first(F.struct("account_id", "underlying_symbol", "selected_expiry", "selected_strike", "stop_loss_price", "entry_price")).alias("_request"),
        F.min(expiry).alias("_earliest"),
        F.min(F.when(is_cand, F.struct(expiry, distance, strike.alias("strike"), listing))).alias("_nearest"),
        F.min(F.when(is_cand & (strike == F.col("selected_strike")), F.struct(expiry, listing))).alias("_listed"),
    ).select("request_id", "_request.*", "_earliest", "_nearest", "_listed")
    per_request = per_request.withColumn("chosen_expiry", F.coalesce("selected_expiry", "_earliest"))
    selected = F.when(F.col("_listed.expiration_date") == F.col("chosen_expiry"), F.col("_listed.listing"))
    chosen = F.when(F.col("selected_strike").isNull(), F.col("_nearest.listing")).otherwise(selected)
    return per_request.select(
        "request_id",
        F.col("chosen_expiry").alias("expiration_date"),
        F.col("_nearest.strike").alias("nearest_strike"),
        F.coalesce(F.col("selected_strike"), F.col("_nearest.strike")).alias("strike_price"),
        chosen.getField("symbol").alias("symbol"),
        chosen.getField("source_seq").alias("source_seq"),
        "account_id",
        "underlying_symbol",
        "stop_loss_price",
        "entry_price",
    )


def nearest_strikes(choices: DataFrame) -> DataFrame:
    """Per request with candidates: chosen expiry and the nearest strike."""
    return choices.filter(F.col("nearest_strike").isNotNull()).select(
        "request_id", "expiration_date", F.col("nearest_strike").alias("strike_price")
    )


def resolve_contracts(requests: DataFrame, choices: DataFrame) -> DataFrame:
    """One row per request: ``resolved``, ``no_contracts`` or ``selection_not_listed``.

    ``expiration_date`` and ``strike_price`` are the chosen ones (null when
    nothing screens in); ``symbol`` and ``source_seq`` only when resolved.
    """
    found = choices.select(
        "request_id", "expiration_date", "strike_price", "symbol", "source_seq",
        F.lit(True).alias("_screened"),
    )
    joined = requests.select("request_id", "account_id", "underlying_symbol").join(
        found, "request_id", "left"
    )
    status = (
        F.when(F.col("_screened").isNull(), F.lit("no_contracts"))
        .when(F.col("symbol").isNull(), F.lit("selection_not_listed"))
        .otherwise(F.lit("resolved"))
    )
    return joined.select(
        "request_id",
        status.alias("status"),
        "expiration_date",
        "strike_price",
        "symbol",
        "source_seq",
        "account_id",
        "underlying_symbol",
    )


def chain_request_outcomes(resolutions: DataFrame) -> DataFrame:
    """Requests and distinct accounts per upper-cased underlying and status."""
    return resolutions.groupBy(
        F.upper("underlying_symbol").alias("underlying"), "status"
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("account_id").alias("accounts"),
    )


def contract_catalog(contracts: DataFrame) -> DataFrame:
    """One row per contract symbol: first listing's attributes and listing count."""
    first = F.min(
        F.struct("source_seq", "underlying_symbol", "type", "expiration_date", "strike_price")
    )
    return contracts.groupBy("symbol").agg(first.alias("_f"), F.count(F.lit(1)).alias("listings")).select(
        "symbol",
        F.col("_f.source_seq").alias("first_seq"),
        "listings",
        F.col("_f.underlying_symbol").alias("underlying_symbol"),
        F.col("_f.type").alias("type"),
        F.col("_f.expiration_date").alias("expiration_date"),
        F.col("_f.strike_price").alias("strike_price"),
    )


def option_intents(choices: DataFrame) -> DataFrame:
    """Resolved requests as option buy intents keyed by ``request_id``."""
    return choices.filter(F.col("symbol").isNotNull()).select(
        F.col("request_id").alias("intent_id"),
        "account_id",
        "symbol",
        F.lit("buy").alias("side"),
        "stop_loss_price",
        "entry_price",
        F.lit(True).alias("is_options"),
    )
