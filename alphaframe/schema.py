"""Column names and schemas shared across the package."""

from pyspark.sql import types as T

# Price and volume columns of one daily bar, in vendor order.
PRICE_COLUMNS = ["close", "high", "low", "open"]
BAR_COLUMNS = ["close", "high", "low", "open", "volume"]

# The 24 indicator columns, in the order the feature table stores them.
# Order matters: collinearity pruning favours earlier columns.
FEATURE_COLUMNS = [
    "return_1d", "log_return_1d", "return_5d", "return_21d", "log_return_5d",
    "log_return_21d", "vol_5d", "rank_5d", "rsi_14", "ma_10", "ma_21",
    "price_over_ma10", "momentum_5d", "momentum_21d", "vol_21d",
    "price_52w_high", "price_52w_low", "macd", "macd_signal", "macd_diff",
    "bb_bbm", "bb_bbh", "bb_bbl", "bb_width",
]

# Candidate model inputs, positions 1..30: bar columns, features, the rate.
CANDIDATE_COLUMNS = BAR_COLUMNS + FEATURE_COLUMNS + ["rfr_21d"]

# Columns never admitted as model features after selection.
EXCLUDED_FEATURES = ["close", "volume"]

FEATURE_TABLE_COLUMNS = ["ticker", "date"] + BAR_COLUMNS + FEATURE_COLUMNS
LABELLED_TABLE_COLUMNS = FEATURE_TABLE_COLUMNS + ["forward_return"]

MERGED_BAR_COLUMNS = ["ticker", "date"] + BAR_COLUMNS + ["load_id", "loaded_at"]

PRICE_BARS_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def labelled_schema() -> T.StructType:
    """Typed schema of the labelled stage table."""
    fields = [T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType())]
    for c in BAR_COLUMNS + FEATURE_COLUMNS + ["forward_return"]:
        fields.append(T.StructField(c, T.LongType() if c == "volume" else T.DoubleType()))
    return T.StructType(fields)
