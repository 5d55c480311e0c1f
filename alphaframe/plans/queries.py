"""Ready-to-run jobs over one data folder.

Each function takes a SparkSession and the folder holding the landed tables
(``price_bars``, ``bar_csv_lines``, ``universes``, ``rate_quotes``) and returns
a DataFrame; nothing is collected except a few scalar bounds and column-name
lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaframe.operators import approx, indicators as ind, quality, ranking, selection, splits
from alphaframe.operators.adjusted import adjusted_history as adjusted_history_of
from alphaframe.operators.backtest import rolling_backtest as backtest_of
from alphaframe.operators.drift import feature_drift as feature_drift_of
from alphaframe.operators.edge import predictive_edge as edge_of
from alphaframe.operators.metrics import accuracy as accuracy_of
from alphaframe.operators.metrics import classification_report as report_of
from alphaframe.operators.metrics import confusion_matrix as confusion_of
from alphaframe.operators.metrics import rule_prediction
from alphaframe.operators.recursive import add_recursive_indicators
from alphaframe.operators.universe import (
    read_universes,
    rows_in_universes,
    universe_date_bounds as universe_bounds_of,
    universe_hit_rates as universe_hits_of,
    universe_members,
)
from alphaframe.plans import panel as pn
from alphaframe.plans import training
from alphaframe.plans.features import feature_table, labelled_table
from alphaframe.plans.sizing import has_at_most
from alphaframe.schema import BAR_COLUMNS, FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS, MERGED_BAR_COLUMNS
from alphaframe.session import scratch_path
from alphaframe.sources import raw_csv
from alphaframe.sources.bars import daily_bars, daily_closes, merged_bars, read_price_bars
from alphaframe.sources.rates import merge_rate_quotes as merge_quotes
from alphaframe.sources.rates import read_rate_quotes, risk_free_rates as rates_of
from alphaframe.sources.tables import read_table


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_bars(merged_bars(spark, data_dir))


def _keyed(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("ticker", "date", *cols)


# --- merged bars and data quality -------------------------------------------

def merge_bar_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged bar table: latest delivered bar per ticker and date."""
    return merged_bars(spark, data_dir).select(*MERGED_BAR_COLUMNS)


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker data-quality counts over every landed row."""
    return quality.bar_quality_report(read_price_bars(spark, data_dir))


def reconcile_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, which landed vendor files hold outdated closes or bars that the merged table lacks."""
    landed = raw_csv.land_raw_bar_files(read_table(spark, data_dir, "bar_csv_lines"))
    return quality.reconcile_files(landed, daily_closes(spark, data_dir))


def adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One continuous close series per ticker, without jumps where downloads were adjusted differently."""
    return adjusted_history_of(read_price_bars(spark, data_dir))


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose close differs between deliveries, with the winning close."""
    return quality.restated_bars(read_price_bars(spark, data_dir))


def bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker date span and completeness of the merged bars."""
    return quality.bar_coverage(merged_bars(spark, data_dir))


def invalid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete merged bars whose prices cannot be real, with a reason."""
    return quality.invalid_bars(merged_bars(spark, data_dir))


def drop_incomplete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged bars without any missing price or volume."""
    return quality.drop_incomplete_bars(merged_bars(spark, data_dir))


# --- raw vendor files -------------------------------------------------------

def land_raw_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars parsed from landed vendor CSV lines."""
    return raw_csv.land_raw_bar_files(read_table(spark, data_dir, "bar_csv_lines"))


def raw_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: header verdict and line counts."""
    return raw_csv.raw_file_report(read_table(spark, data_dir, "bar_csv_lines"))


# --- rates ------------------------------------------------------------------

def merge_rate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean quote per symbol and date, the latest delivery winning."""
    return merge_quotes(read_rate_quotes(spark, data_dir))


def risk_free_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 21-day compounded risk-free return from the 13-week bill yield."""
    return rates_of(read_rate_quotes(spark, data_dir))


# --- indicators -------------------------------------------------------------

def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """close / close n rows earlier - 1 for n = 1, 5, 21 on each merged daily series."""
    df = ind.add_simple_returns(daily_closes(spark, data_dir), (1, 5, 21))
    return _keyed(df, "return_1d", "return_5d", "return_21d")


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(close / close n rows earlier) for n = 1, 5, 21."""
    df = ind.add_log_returns(daily_closes(spark, data_dir), (1, 5, 21))
    return _keyed(df, "log_return_1d", "log_return_5d", "log_return_21d")


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """close / close n rows earlier for n = 5, 21."""
    df = ind.add_momentum(daily_closes(spark, data_dir), (5, 21))
    return _keyed(df, "momentum_5d", "momentum_21d")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of the 1-row return over full 5- and 21-row windows."""
    df = ind.add_volatility(daily_closes(spark, data_dir), (5, 21))
    return _keyed(df, "vol_5d", "vol_21d")


def rolling_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of the close among the last five closes, scaled to [0, 1]."""
    return _keyed(ind.add_rolling_rank(daily_closes(spark, data_dir), 5), "rank_5d")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing means of the close over full 10- and 21-row windows."""
    return _keyed(ind.add_moving_averages(daily_closes(spark, data_dir), (10, 21)), "ma_10", "ma_21")


def price_over_ma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close over its trailing 10-row mean."""
    return _keyed(ind.add_price_over_ma(daily_closes(spark, data_dir), (10,)), "price_over_ma10")


def price_to_52w_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close over the highest and the lowest close of the last 252 rows."""
    return _keyed(ind.add_price_to_range(daily_closes(spark, data_dir), 252), "price_52w_high", "price_52w_low")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row mean, mean +/- two population deviations, and the band width."""
    return _keyed(ind.add_bollinger(daily_closes(spark, data_dir), 20, 2.0),
                  "bb_bbm", "bb_bbh", "bb_bbl", "bb_width")


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive averages of the close with spans 12 and 26."""
    bars = daily_closes(spark, data_dir)
    return _keyed(add_recursive_indicators(bars, ema_spans=(12, 26)), "ema_12", "ema_26")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row relative strength index of the close."""
    bars = daily_closes(spark, data_dir)
    return _keyed(add_recursive_indicators(bars, rsi_window=14), "rsi_14")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line (EMA 12 - EMA 26), its span-9 signal line and their difference."""
    bars = daily_closes(spark, data_dir)
    return _keyed(add_recursive_indicators(bars, macd_spans=(12, 26, 9)), "macd", "macd_signal", "macd_diff")


def forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """21-row forward return of the close on the merged daily series."""
    bars = daily_closes(spark, data_dir)
    return ind.add_forward_return(bars, 21).select("ticker", "date", "close", "forward_return")


# --- feature and label tables -----------------------------------------------

def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 features per ticker with incomplete rows dropped."""
    return feature_table(_bars(spark, data_dir))


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows plus the 21-row forward return."""
    return labelled_table(_bars(spark, data_dir))


# --- returns against the risk-free rate ---------------------------------------

def _returns_with_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    fwd = forward_return(spark, data_dir)
    rates = rates_of(read_rate_quotes(spark, data_dir)).select("date", "rfr_21d")
    if has_at_most(rates, pn.MAX_BROADCAST_DATES):
        rates = F.broadcast(rates)
    return fwd.join(rates, "date")


def hit_rate_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the share of rows whose forward return beat the rate."""
    joined = _returns_with_rate(spark, data_dir)
    agg = joined.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("forward_return") > F.col("rfr_21d")).alias("hits"))
    return agg.withColumn("hit_rate", F.col("hits") / F.col("rows"))


def modelling_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling panel: labelled rows joined to the day's 21-day risk-free
    return (dates without a rate and the panel's last date dropped), with
    ``target_class``."""
    return pn.panel_from_dir(spark, data_dir)


def outperformance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and date: forward return, rate and whether it beat the rate."""
    return pn.panel_from_dir(spark, data_dir).select(
        "ticker", "date", "forward_return", "rfr_21d", "target_class")


def panel_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last labelled date and the labelled row count."""
    return pn.panel_date_bounds(pn.labelled_from_dir(spark, data_dir))


def panel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-free returns for first_date <= date < last_date of the labelled panel."""
    return pn.panel_rates(pn.labelled_from_dir(spark, data_dir), pn.rates_from_dir(spark, data_dir))


def dates_without_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows the rate join drops, per date, with the reason."""
    return pn.dates_without_rate(pn.labelled_from_dir(spark, data_dir), pn.rates_from_dir(spark, data_dir))


# --- splits -------------------------------------------------------------------

def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.panel_from_dir(spark, data_dir).where(pn.sample_column() == "train")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row tagged train (before the split date) or test."""
    return pn.panel_from_dir(spark, data_dir).select("ticker", "date", pn.sample_column().alias("sample"))


def panel_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global 0-based position of every panel row in (date, ticker) order."""
    panel = pn.panel_from_dir(spark, data_dir).select("ticker", "date")
    return splits.chronological_positions(panel).select("ticker", "date", "position")


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with their position and expanding-window fold (0 = always trained on)."""
    train = _train(spark, data_dir).select("ticker", "date")
    return splits.time_series_folds(train).select("ticker", "date", "position", "fold")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per class and the positive-class weight negatives / positives."""
    return splits.class_balance(_train(spark, data_dir))


def fold_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per fold and class, zero counts included."""
    train = _train(spark, data_dir).select("ticker", "date", "target_class")
    return splits.fold_class_balance(splits.time_series_folds(train))


# --- correlations and selection ---------------------------------------------------

def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each candidate column with the forward return."""
    return selection.target_correlation(pn.panel_from_dir(spark, data_dir))


def signal_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates whose absolute correlation with the forward return exceeds 0.05."""
    return selection.signal_screen(selection.target_correlation(pn.panel_from_dir(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute pairwise correlations of the screened columns, strict upper triangle."""
    return selection.screen_and_matrix(pn.panel_from_dir(spark, data_dir))[1]


def collinearity_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each screened feature, whether the collinearity prune keeps it, and the
    earlier feature that removes it."""
    panel = pn.panel_from_dir(spark, data_dir)
    screen, matrix, _ = selection.selection_for_panel(panel)
    return selection.prune_report(screen, matrix)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screened features left after the collinearity prune and the exclusions, in order."""
    panel = pn.panel_from_dir(spark, data_dir)
    _, _, selected = selection.selection_for_panel(panel)
    return selected


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows: the selected feature values as an ordered array, label and sample."""
    panel = pn.panel_from_dir(spark, data_dir)
    _, _, selected = selection.selection_for_panel(panel)
    names = selection.selected_names(selected)
    return panel.select("ticker", "date", pn.sample_column().alias("sample"),
                        F.array(*[F.col(c).cast("double") for c in names]).alias("features"),
                        "target_class")


def yearly_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each candidate with the forward return within each calendar year."""
    panel = pn.panel_from_dir(spark, data_dir)
    out = selection.grouped_target_correlation(panel, F.year("date"), "year")
    return out.select(F.col("year").cast("int"), "feature", "rows", "corr")


def ticker_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each candidate with the forward return within each ticker."""
    return selection.grouped_target_correlation(pn.panel_from_dir(spark, data_dir), "ticker", "ticker")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature and hold-out month, how far its values have moved from those of the training period."""
    return feature_drift_of(feature_rows(spark, data_dir), FEATURE_COLUMNS, pn.DEFAULT_SPLIT_DATE)


def factor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, how well it ranks stocks within each day, and the returns of five groups."""
    return ranking.factor_report(pn.panel_from_dir(spark, data_dir), FEATURE_COLUMNS)


# --- rule-based evaluation -------------------------------------------------------

def _rule_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    test = pn.panel_from_dir(spark, data_dir).where(pn.sample_column() == "test")
    return rule_prediction(test)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the rule-based stand-in prediction on hold-out rows."""
    return confusion_of(_rule_scored(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hold-out rows where the rule-based stand-in prediction is right."""
    return accuracy_of(_rule_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the stand-in prediction, with averages."""
    return report_of(_rule_scored(spark, data_dir))


# --- approximate summaries ---------------------------------------------------------

def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1, 5, 50, 95 and 99 percent quantiles of the daily return per ticker."""
    returns = ind.add_simple_returns(daily_closes(spark, data_dir), (1,))
    return approx.approx_quantiles(returns, "return_1d", "ticker")


def approx_daily_ticker_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of distinct tickers with a close, per date."""
    closes = merged_bars(spark, data_dir).where(F.col("close").isNotNull())
    return approx.approx_distinct_per(closes, "ticker", "date", "tickers")


# --- study universes -----------------------------------------------------------------

def scan_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged bars of each study's tickers inside its [start, end) window."""
    members = universe_members(read_universes(spark, data_dir))
    rows = rows_in_universes(_bars(spark, data_dir), members)
    return rows.select("universe_id", "ticker", "date", *BAR_COLUMNS)


def universe_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study: tickers listed and found, bars, first and last bar date in the window."""
    return universe_bounds_of(read_universes(spark, data_dir), merged_bars(spark, data_dir))


def universe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of each study's tickers inside its window (features use the full series)."""
    members = universe_members(read_universes(spark, data_dir))
    rows = rows_in_universes(feature_rows(spark, data_dir), members)
    return rows.select("universe_id", *FEATURE_TABLE_COLUMNS)


def universe_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study: how often its tickers beat the risk-free return inside the window."""
    return universe_hits_of(read_universes(spark, data_dir), _returns_with_rate(spark, data_dir))


# --- boosted-tree models ------------------------------------------------------------


def _model_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.panel_from_dir(spark, data_dir)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed setting (100 trees, depth 3, rate 0.1) on the selected features; hold-out scores."""
    return training.fit_default(_model_panel(spark, data_dir))


def _training_run(spark: SparkSession, data_dir: str) -> training.TrainingResult:
    return training.run_training(spark, _model_panel(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each selected feature in the tuned model."""
    return _training_run(spark, data_dir).importance


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most important selected features of the tuned model."""
    return _training_run(spark, data_dir).top


def predict_outperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the tuned setting refit on the top features."""
    return _training_run(spark, data_dir).predictions


def predictive_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the final model beats always guessing one class on hold-out rows by more than luck."""
    return edge_of(_training_run(spark, data_dir).predictions)


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the final model's hold-out accuracy comes from having seen the hold-out period."""
    days = 21
    ends = F.lead("date", days).over(ind.series_window("ticker", "date"))
    labelled = ind.add_forward_return(feature_rows(spark, data_dir).withColumn("label_end", ends), days)
    panel = pn.modelling_panel(pn.materialize(labelled), pn.rates_from_dir(spark, data_dir))
    return training.leakage_report(spark, pn.materialize(panel))


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar year: retrain on all earlier years, accuracy on the year."""
    return training.walk_forward(_model_panel(spark, data_dir))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the yearly retrained model's picks earn when held 21 rows at a time, against the market and cash."""
    return backtest_of(training.walk_forward_predictions(
        _model_panel(spark, data_dir), keep=["forward_return", "rfr_21d"]))
