"""Report jobs over clean bars, indicators and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.columns import finite, is_nan_safe_number, nan_safe_gt, nan_safe_lt
from barsmith.operators import analytics as an
from barsmith.operators import stats
from barsmith.operators.bars import BUCKET
from barsmith.operators.blocks import DEFAULT_ROWS_PER_BLOCK, block_window, blocked
from barsmith.operators.indicators import FEATURES_HISTORY, FEATURES_PLUS_HISTORY, features
from barsmith.operators.marts import features_plus_table, labels_table
from barsmith.operators.ml import direction_report
from barsmith.operators.resample import resample_bars
from barsmith.plans.bars import (
    AS_OF,
    TRAIN_DAYS,
    VALID_DAYS,
    build_bars_4h,
    build_features,
    build_features_plus,
    build_labels,
    clean,
    hourly_clean,
)
from barsmith.schemas import CLEAN, FEATURES
from barsmith.sinks.workspace import stage
from barsmith.sources.tables import read_table

SERIES = ["symbol", "interval_"]
FEATURE_COLS = ("r1", "sma_24", "sma_96", "rsi_14", "vol_30", "macd_sma", "macd_signal_sma")
PLUS_FEATURES = ("bb_mid_20", "bb_std_20", "bb_dev_20", "atr_14", "vwap_30", "obv",
                 "bb_low_20", "bb_high_20")


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-bar gaps inside every clean series."""
    return an.gaps(clean(spark, data_dir, bucketed=True))


def coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars per series and day against a full day's count."""
    return an.daily_coverage(clean(spark, data_dir))


def latest_bar_per_series(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each series' newest clean bar and its age in seconds at ``as_of``."""
    latest = an.latest_per_series(clean(spark, data_dir))
    return latest.select(*[f.name for f in CLEAN.fields],
                         an.age_seconds(F.col("timestamp"), as_of).alias("age_s"))


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All series at their latest bar: RSI, MACD, Bollinger bands, ATR and VWAP."""
    # No indicator at the latest bar looks back further than this.
    c = an.last_rows(clean(spark, data_dir, bucketed=True), max(FEATURES_HISTORY, FEATURES_PLUS_HISTORY) + 1)
    f = an.latest_per_series(
        features_from(c).select(*SERIES, "timestamp", "close", "rsi_14", "macd_sma", "macd_signal_sma"))
    fp = an.latest_per_series(features_plus_table(c).select(
        *SERIES, "timestamp", "bb_low_20", "bb_high_20", "atr_14", "vwap_30"))
    joined = f.join(fp, on=[*SERIES, "timestamp"], how="inner")
    return joined.select(
        *SERIES, "timestamp", "close", "rsi_14", "macd_sma", "macd_signal_sma", "bb_low_20",
        "bb_high_20", "atr_14", "vwap_30",
        nan_safe_gt("close", "bb_high_20").alias("above_band"),
        nan_safe_lt("close", "bb_low_20").alias("below_band"))


def features_from(clean_bucketed: DataFrame, with_prev_vol: bool = False,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """build_features rows from clean bars; optionally with the previous row's vol_30."""
    keep_bucket = [BUCKET] if BUCKET in clean_bucketed.columns else []
    b = blocked(clean_bucketed.select("timestamp", "dt", *SERIES, "close", *keep_bucket),
                SERIES, history=FEATURES_HISTORY + (1 if with_prev_vol else 0),
                rows_per_block=rows_per_block)
    w = block_window(SERIES)
    out = features(b, w, keep=("timestamp", "dt", *SERIES, "_row", "_block", "_owned"))
    cols = [f.name for f in FEATURES.fields]
    if with_prev_vol:
        out = out.withColumn("prev_vol", F.lag("vol_30", 1).over(w))
        cols.append("prev_vol")
    return out.where(F.col("_owned")).select(*cols)


def bollinger_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars closing outside their 20-bar Bollinger band."""
    return an.band_breaks(build_features_plus(spark, data_dir))


def return_spikes(spark: SparkSession, data_dir: str, k: float = 5.0) -> DataFrame:
    """Bars whose return exceeds ``k`` times the previous bar's 30-bar volatility."""
    return an.spikes(features_from(clean(spark, data_dir, bucketed=True), with_prev_vol=True), k)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' largest peak-to-trough fall in close."""
    return an.drawdowns(clean(spark, data_dir, bucketed=True))


def top_movers_daily(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per day, the symbols with the five best and five worst daily returns."""
    days = resample_bars(hourly_clean(spark, data_dir), 86400, "1d", expected=24,
                         partial_close=True)
    ok = is_nan_safe_number("open") & (F.col("open") != 0)
    rets = days.where(ok).select("dt", "symbol",
                                 ((F.col("close") - F.col("open")) / F.col("open")).alias("ret"))
    up = an.top_per_day(rets, "ret", n, descending=True).withColumn("side", F.lit("up"))
    down = an.top_per_day(rets, "ret", n, descending=False).withColumn("side", F.lit("down"))
    return up.unionByName(down).select("dt", "side", "rank", "symbol", "ret")


def top_turnover_daily(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per day, the ten symbols with the largest traded value on hourly bars."""
    bars = hourly_clean(spark, data_dir).where(F.col("close").isNotNull() & F.col("volume").isNotNull())
    # A symbol has few hourly bars a day. They are added up in order of size, so the total, and
    # the ranking of near-equal totals, does not depend on which task adds what first.
    values = F.array_sort(F.collect_list(F.col("close") * F.col("volume")))
    turnover = bars.groupBy("dt", "symbol").agg(
        F.aggregate(values, F.lit(0.0), lambda total, value: total + value).alias("turnover"))
    return an.top_per_day(turnover, "turnover", n).select("dt", "rank", "symbol", "turnover")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and split: rows, labelled rows, up rate and mean forward return."""
    labels = build_labels(spark, data_dir)
    labelled = F.col("close_fwd1").isNotNull()
    return labels.groupBy(*SERIES, "split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(labelled).alias("n_labeled"),
        F.avg(F.when(labelled, F.col("target_up_1").cast("double"))).alias("up_rate"),
        F.avg("target_ret_1").alias("mean_ret"))


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per feature column and series."""
    return an.null_profile(build_features(spark, data_dir), FEATURE_COLS)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean series: span, bar count, gaps, return mean and deviation, volume."""
    c = clean(spark, data_dir, bucketed=True)
    base = c.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_bars"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"), F.sum("volume").alias("total_volume"))
    n_gaps = an.gaps(c).groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_gaps"))
    rets = features_from(c).groupBy(*SERIES).agg(F.avg("r1").alias("mean_r1"),
                                                 F.stddev_samp("r1").alias("std_r1"))
    out = base.join(n_gaps, on=SERIES, how="left").join(rets, on=SERIES, how="left")
    return out.select(*SERIES, "n_bars", "first_ts", "last_ts",
                      F.coalesce("n_gaps", F.lit(0).cast("long")).alias("n_gaps"),
                      "mean_r1", "std_r1", "total_volume")


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars and mean return and volume per symbol and UTC hour of day."""
    c1h = clean(spark, data_dir, bucketed=True).where(F.col("interval_") == "1h")
    return an.intraday(an.hourly_returns(c1h))


def pairwise_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of hourly returns for every pair of symbols with 30+ common bars."""
    c1h = clean(spark, data_dir, bucketed=True).where(F.col("interval_") == "1h")
    r = an.hourly_returns(c1h).where(finite("r1")).select("symbol", "timestamp", "r1")
    return stats.pairwise_correlation(r)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1/5/50/95/99 percent quantiles of returns per series."""
    c = clean(spark, data_dir, bucketed=True)
    r = an.hourly_returns(c).where(is_nan_safe_number("r1"))
    return stats.approx_quantiles(r, SERIES, "r1", [0.01, 0.05, 0.5, 0.95, 0.99],
                                  ["q01", "q05", "q50", "q95", "q99"])


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of (high - low) / close per series."""
    c = clean(spark, data_dir)
    ok = is_nan_safe_number("high") & is_nan_safe_number("low") & is_nan_safe_number("close") \
        & (F.col("close") != 0)
    x = c.where(ok).withColumn("x", (F.col("high") - F.col("low")) / F.col("close"))
    return stats.approx_quantiles(x, SERIES, "x", [0.5, 0.95], ["median", "p95"])


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows and an estimate of distinct bar times per landed series."""
    landing = read_table(spark, data_dir, "landing_bars")
    return stats.distinct_estimate(landing, ["symbol", "interval"], "timestamp")


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist entries against landed series: never loaded, unlisted, inactive yet loaded."""
    watch = read_table(spark, data_dir, "watchlist").groupBy("symbol", "interval").agg(
        F.max(F.col("active").cast("int")).cast("boolean").alias("active"))
    landed = read_table(spark, data_dir, "landing_bars").groupBy("symbol", "interval").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"))
    both = watch.withColumn("_listed", F.lit(True)).join(landed, ["symbol", "interval"], "full_outer")
    listed = F.coalesce(F.col("_listed"), F.lit(False))
    rows = F.coalesce(F.col("landed_rows"), F.lit(0).cast("long"))
    status = (F.when(listed & (rows == 0), F.lit("never_loaded"))
              .when(~listed & (rows > 0), F.lit("unlisted"))
              .when(listed & ~F.col("active") & (rows > 0), F.lit("inactive_loaded"))
              .otherwise(F.lit("ok")))
    return both.select("symbol", "interval", listed.alias("listed"), "active",
                       rows.alias("landed_rows"), "first_run", "last_run", status.alias("status"))


def resample_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields where delivered 4-hour bars differ from 4-hour bars resampled from hourly bars."""
    resampled = build_bars_4h(spark, data_dir).where(F.col("close").isNotNull())
    delivered = clean(spark, data_dir).where(F.col("interval_") == "4h")
    fields = ("open", "high", "low", "close", "volume")
    r = resampled.select("symbol", "timestamp", *[F.col(c).alias(f"r_{c}") for c in fields])
    d = delivered.select("symbol", "timestamp", *[F.col(c).alias(f"d_{c}") for c in fields])
    both = r.join(d, on=["symbol", "timestamp"], how="inner")

    def differs(c):
        a, b = F.col(f"r_{c}"), F.col(f"d_{c}")
        one_null = a.isNull() != b.isNull()
        scale = F.greatest(F.abs(a), F.abs(b))
        rel = F.when(scale == 0, F.lit(0.0)).otherwise(F.abs(a - b) / scale)
        return one_null | F.coalesce(rel > F.lit(1e-9), F.lit(False))

    pairs = F.array(*[F.when(differs(c), F.struct(F.lit(c).alias("field"),
                                                  F.col(f"r_{c}").alias("resampled"),
                                                  F.col(f"d_{c}").alias("delivered")))
                      for c in fields])
    return (both.select("symbol", "timestamp", F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("_p"))
            .select("symbol", "timestamp", "_p.field", "_p.resampled", "_p.delivered"))


def train_direction_classifier(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                               train_days: int = 200, valid_days: int = 60) -> DataFrame:
    """Fit a next-bar direction classifier on train; report rows, base rate and accuracy per split."""
    labels = labels_table(clean(spark, data_dir, bucketed=True), as_of, train_days, valid_days)
    rows = stage(spark, labels.select("split", "close_fwd1", "target_up_1", *PLUS_FEATURES),
                 "direction_rows")
    return direction_report(rows, PLUS_FEATURES)


def feature_drift(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Population stability index of each feature between the valid and test splits."""
    labels = labels_table(clean(spark, data_dir, bucketed=True), as_of, TRAIN_DAYS, VALID_DAYS)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                      for c in PLUS_FEATURES])
    long = stage(spark, labels.where(F.col("split").isin("valid", "test"))
                 .select("split", F.explode(pairs).alias("_p"))
                 .select("split", "_p.feature", "_p.value").where(finite("value")),
                 "feature_drift_values")
    valid = long.where(F.col("split") == "valid")
    deciles = [i / 10 for i in range(1, 10)]
    edges = stats.nearest_rank_percentiles(valid, ["feature"], "value", deciles)
    psi = stats.psi_by_bins(long, edges.select("feature", "p", "edge"), "feature", "split", "value",
                            "valid", "test", n_edges=len(deciles))
    return psi.select("feature", F.col("n_expected").alias("n_valid"),
                      F.col("n_actual").alias("n_test"), "psi")

