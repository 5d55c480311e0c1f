"""alphaframe: factor research on daily equity bars with Spark.

The package turns landed vendor downloads into one clean bar table, computes
technical indicators per ticker, labels each row by whether its forward return
beats the risk-free rate, selects features by correlation, and tunes and
evaluates a gradient-boosted classifier on time-ordered folds.

Every function takes and returns Spark DataFrames; paths are arguments.
"""

from alphaframe.schema import BAR_COLUMNS, FEATURE_COLUMNS, CANDIDATE_COLUMNS

__all__ = ["BAR_COLUMNS", "FEATURE_COLUMNS", "CANDIDATE_COLUMNS"]
