"""Default parameters of the incident pipeline.

These are the values the forecasting workflow was designed around; every
operator takes them as arguments, so other cities, categories or dates only
change the call.
"""

from __future__ import annotations

import datetime as dt

# Run date of the pipeline and the history kept before it, in days.
AS_OF = dt.datetime(2025, 3, 5, 0, 0, 0)
LOOKBACK_DAYS = 1460
# First instant of the history window. The window is nominally four years
# back from the run date; it is pinned here because 1,460 days before
# 2025-03-05 falls on 2021-03-06 while the published window opens 2021-03-05.
WINDOW_START = dt.datetime(2021, 3, 5, 0, 0, 0)

# Categories removed from every output of the clean incident table.
DENY_LIST = (
    "CRIMINAL SEXUAL ASSAULT",
    "OFFENSE INVOLVING CHILDREN",
    "SEX OFFENSE",
    "PROSTITUTION",
)

# Number of most frequent categories that get a monthly series.
TOP_K = 20

# First month of the validate split; earlier months train the models.
CUTOFF = dt.date(2025, 1, 1)

# Forecast horizons in months, and the lag window of the recursive model.
HORIZONS = 4
LAGS = 6

# City bounding box (longitude, latitude) and the number of grid edges per axis.
LON_MIN, LON_MAX = -87.85, -87.5
LAT_MIN, LAT_MAX = 41.65, 42.05
GRID_EDGES = 80

# Reference latitude for the map aspect ratio of sampled points.
REF_LAT = 41.85

# Seed of every seeded draw (sampling, imputation, shuffles).
SEED = 42

# Boosted-tree settings of the recursive and direct forecasters.
GBT_TREES = 400
GBT_DEPTH = 6
GBT_STEP = 0.05
GBT_SUBSAMPLE = 0.8
GBT_FEATURE_SUBSET = "0.8"

# Multi-output network: hidden units, epochs and mini-batch size.
NN_HIDDEN = 32
NN_EPOCHS = 40
NN_BATCH = 128
# Least number of parts of the training rows that learn side by side in each
# epoch, and the rows from which there are more parts.
NN_SHARDS = 4
NN_SHARD_ROWS = 250_000
