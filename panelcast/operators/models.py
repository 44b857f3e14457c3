"""Model operators on MLlib and Spark expressions.

* Boosted trees for the one-step recursive model and the per-horizon direct
  models, grown side by side on parts of the rows (see ``boosting``), and
  MLlib's least squares.
* Recursive multi-step prediction as chained ``transform`` calls: each
  step's prediction becomes the next step's newest lag, with no driver loop
  over data.
* A small multi-output network trained data-parallel: every epoch the
  current weights travel to the partitions, each partition runs mini-batch
  Adam over its own rows in NumPy, and the per-partition weights are
  averaged by row count (model averaging). Only the weights, never rows,
  reach the driver. Prediction compiles the network into column
  expressions, so scoring runs in the JVM with whole-stage codegen.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import settings as S
from panelcast.operators.boosting import BoostedTrees, TreeModel, fit_trees, spread


def gbt(label: str = "label", trees: int = S.GBT_TREES, depth: int = S.GBT_DEPTH, step: float = S.GBT_STEP,
        subsample: float = S.GBT_SUBSAMPLE, feature_subset: str = S.GBT_FEATURE_SUBSET, seed: int = S.SEED,
        max_bins: int = 256) -> BoostedTrees:
    return BoostedTrees(label, trees, depth, step, subsample, float(feature_subset), seed, max_bins)


def least_squares(label: str = "label", prediction: str = "prediction") -> LinearRegression:
    """Ordinary least squares with an intercept and no penalty."""
    return LinearRegression(labelCol=label, predictionCol=prediction, featuresCol="features", regParam=0.0,
                            fitIntercept=True, solver="normal")


#: Parts of a model's training rows, whatever the table's size or the cluster.
#: Every part grows its own trees, so this number is part of a model's
#: settings; raise it for large frames.
FIT_TASKS = 8


def fit_pipeline(train: DataFrame, features: Sequence[str], regressor: BoostedTrees | LinearRegression,
                 tasks: int = FIT_TASKS) -> TreeModel | PipelineModel:
    """Fit ``regressor`` on the training rows, dealt to ``tasks`` tasks by a hash
    of all their values and sorted there, so the same rows always give the same
    model."""
    if isinstance(regressor, BoostedTrees):
        return fit_trees(train, features, regressor, tasks)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    data = train.repartition(tasks, F.xxhash64(*train.columns)).sortWithinPartitions(*train.columns).persist()
    try:
        return Pipeline(stages=[assembler, regressor]).fit(data)
    finally:
        data.unpersist()


def fit_many(jobs: dict, workers: int = 4) -> dict:
    """Fit several independent models at once. Submitting them from parallel
    threads keeps the cluster busy when one model has fewer tasks than it has
    cores."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(jobs)))) as pool:
        futures = {k: pool.submit(fit_pipeline, *args) for k, args in jobs.items()}
        return {k: f.result() for k, f in futures.items()}


def importances(spark: SparkSession, model: TreeModel, features: Sequence[str]) -> DataFrame:
    """(feature, importance) of a fitted tree ensemble; they sum to 1."""
    vec = model.importances()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, vec)], "feature string, importance double")


def predict(model: TreeModel | PipelineModel, df: DataFrame, out: str) -> DataFrame:
    """Apply a fitted model and keep its prediction as ``out``."""
    if isinstance(model, TreeModel):
        return model.predict(df, out)
    reg = model.stages[-1]
    pred = reg.getPredictionCol()
    return model.transform(df).drop("features").withColumnRenamed(pred, out)


def recursive_steps(model: TreeModel | PipelineModel, windows: DataFrame, lags: int, steps: int, keys: Sequence[str],
                    extra: Sequence[str] = ("series_code",)) -> DataFrame:
    """Recursive forecasts from complete history windows.

    Step 1 uses lag_k = history[lags - k] and the calendar of the month
    after the origin; each later step shifts the lags by one, puts the
    previous prediction into lag_1 and advances the calendar. Returns one
    row per key, origin and horizon; incomplete windows get nulls."""
    complete = windows.where(F.col("complete"))
    cur = spread(complete.select(*keys, "origin", *extra,
                                 *[F.col("history")[lags - k].alias(f"lag_{k}") for k in range(1, lags + 1)]))
    preds = []
    for s in range(1, steps + 1):
        target = F.add_months("origin", s)
        cur = cur.withColumn("year", F.year(target)).withColumn("month", F.month(target))
        cur = predict(model, cur, f"_p{s}")
        preds.append(f"_p{s}")
        cur = cur.select(*keys, "origin", *extra, *preds, F.col(f"_p{s}").alias("lag_1"),
                         *[F.col(f"lag_{k}").alias(f"lag_{k + 1}") for k in range(1, lags)])
    done = cur.select(*keys, "origin", F.array(*[F.col(p) for p in preds]).alias("_preds"))
    missing = windows.where(~F.col("complete")).select(
        *keys, "origin", F.array(*[F.lit(None).cast("double") for _ in range(steps)]).alias("_preds"))
    both = done.unionByName(missing)
    # The outer form, as Spark would filter empty arrays first and run the model again for that.
    return both.select(*keys, "origin", F.posexplode_outer("_preds").alias("_h", "prediction")).select(
        *keys, "origin", (F.col("_h") + 1).alias("horizon"),
        F.add_months("origin", F.col("_h") + 1).alias("target_period"), "prediction")


def holdout_curve(model: TreeModel, holdout: DataFrame, label: str) -> list:
    """RMSE on ``holdout`` after each boosting round, in one pass. An empty
    holdout has no RMSE: every round is None."""
    errors = model.squared_errors(holdout, label)
    return [math.sqrt(e) for e in errors] if errors else [None] * int(model.rounds[-1])


# ------------------------------------------------------------ network

def scaling_stats(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, mean, scale) over ``train``: mean and population
    standard deviation, scale 1 where the deviation is 0. One aggregate."""
    agg = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    parts = ", ".join(f"'{c}', `m_{c}`, `s_{c}`" for c in cols)
    long = agg.selectExpr(f"stack({len(cols)}, {parts}) as (column_name, mean, sd)")
    return long.select("column_name", F.col("mean").cast("double").alias("mean"),
                       F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")).cast("double").alias("scale"))


def standardize(df: DataFrame, stats: dict, cols: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Adds prefix+col = (col - mean) / scale; ``stats`` maps a column to
    its (mean, scale), a handful of numbers."""
    for c in cols:
        m, s = stats[c]
        df = df.withColumn(f"{prefix}{c}", (F.col(c).cast("double") - F.lit(m)) / F.lit(s))
    return df


def init_weights(n_in: int, hidden: int, n_out: int, seed: int) -> dict:
    rng = np.random.default_rng(seed)
    return {
        "w1": rng.normal(0, np.sqrt(2.0 / n_in), (n_in, hidden)),
        "b1": np.zeros(hidden),
        "w2": rng.normal(0, np.sqrt(1.0 / hidden), (hidden, n_out)),
        "b2": np.zeros(n_out),
    }


def _pack(w: dict) -> list:
    return [w["w1"].tolist(), w["b1"].tolist(), w["w2"].tolist(), w["b2"].tolist()]


def averaged(parts: DataFrame, shards: int, fan: int) -> np.ndarray:
    """The mean of the flat weights ``w`` of numbered parts (shard, n, w),
    each counting by its rows n.

    Up to ``fan`` neighbours are averaged in one task, then up to ``fan`` of
    their means, and so on; the driver gets the last ``fan`` or fewer. Sums
    follow the parts' numbers, so the mean is the same in every run."""
    def mean(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("shard")
        n, w = frame["n"].to_numpy(), np.stack(frame["w"].to_numpy())
        return pd.DataFrame({"shard": [frame["shard"].iloc[0] // fan], "n": [n.sum()], "w": [(n[:, None] * w).sum(axis=0) / n.sum()]})

    while shards > fan:
        parts = parts.groupBy(F.floor(F.col("shard") / fan)).applyInPandas(mean, parts.schema)
        shards = -(-shards // fan)
    return mean(parts.toPandas())["w"].iloc[0]


def number_blocks(cols: Sequence[str], part: str):
    """Turns frames of rows into a row each: the number of their part, and their
    values as one array of doubles."""
    def pack(frames):
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"shard": frame[part].iloc[:1].to_numpy(), "numbers": [frame[cols].to_numpy(float).tobytes()]})

    return pack


def train_network(df: DataFrame, x_cols: Sequence[str], y_cols: Sequence[str], hidden: int, epochs: int,
                  batch: int, seed: int, lr: float = 1e-3, shards: int = 4, epochs_seen: list | None = None,
                  fan: int = 32) -> dict:
    """Data-parallel training of an MLP (one ReLU hidden layer, linear
    outputs, mean squared error, Adam) by per-epoch model averaging.

    Rows are hashed into ``shards`` fixed parts and ordered within each by
    the same hash (then their values), so the result depends only on the
    data, the seed and ``shards``, not on how the input was partitioned. The
    rows are kept as blocks of plain numbers, as turning them into Arrow columns
    anew for every epoch would take longer than learning. Each task shuffles
    mini-batches within a block; it may hold its part's blocks at once. The parts' weights are averaged in a tree, ``fan`` at a time. The weights after
    each epoch are added to ``epochs_seen``. Without rows, the weights stay as
    they were drawn."""
    spark = df.sparkSession
    xs, ys = list(x_cols), list(y_cols)
    data = (df.select(*[F.col(c).cast("double") for c in xs + ys])
            .withColumn("_h", F.xxhash64(*[F.col(c) for c in xs + ys], F.lit(seed)))
            .withColumn("_shard", F.pmod(F.col("_h"), F.lit(shards)).cast("int"))
            .repartitionById(shards, "_shard")
            .sortWithinPartitions("_h", *xs, *ys)
            .mapInPandas(number_blocks(xs + ys, "_shard"), "shard int, numbers binary")
            .persist())
    weights = init_weights(len(xs), hidden, len(ys), seed)
    learns = not data.isEmpty()
    try:
        for epoch in range(epochs):
            bw = spark.sparkContext.broadcast(json.dumps(_pack(weights)))

            def local_epoch(frames, bw=bw, epoch=epoch):
                import json as _json

                import numpy as _np
                import pandas as _pd
                start = [_np.array(p) for p in _json.loads(bw.value)]
                ends = _np.cumsum([p.size for p in start])[:-1]
                # All weights in one array, so that a step updates them at once; the matrices are views of it.
                params = _np.concatenate([p.ravel() for p in start])
                grads, m, v = _np.zeros_like(params), _np.zeros_like(params), _np.zeros_like(params)
                w1, b1, w2, b2 = (x.reshape(p.shape) for x, p in zip(_np.split(params, ends), start))
                g_w1, g_b1, g_w2, g_b2 = (x.reshape(p.shape) for x, p in zip(_np.split(grads, ends), start))
                t = 0
                seen = 0
                blocks = (row for frame in frames for row in frame.itertuples(index=False))
                for part_no, (shard, numbers) in enumerate(blocks):
                    rows = _np.frombuffer(numbers).reshape(-1, len(xs) + len(ys))
                    seen += len(rows)
                    order = _np.random.default_rng([seed, epoch, shard, part_no]).permutation(len(rows))
                    x, y = rows[:, :len(xs)][order], rows[:, len(xs):][order]
                    for first in range(0, len(x), batch):
                        xb, yb = x[first:first + batch], y[first:first + batch]
                        h = xb @ w1 + b1
                        a = _np.maximum(h, 0.0)
                        g_out = 2.0 * (a @ w2 + b2 - yb) / yb.size
                        _np.matmul(a.T, g_out, out=g_w2)
                        g_out.sum(axis=0, out=g_b2)
                        g_h = (g_out @ w2.T) * (h > 0)
                        _np.matmul(xb.T, g_h, out=g_w1)
                        g_h.sum(axis=0, out=g_b1)
                        t += 1
                        m = 0.9 * m + 0.1 * grads
                        v = 0.999 * v + 0.001 * grads * grads
                        params -= lr * (m / (1 - 0.9 ** t)) / (_np.sqrt(v / (1 - 0.999 ** t)) + 1e-7)
                if seen == 0:
                    return
                yield _pd.DataFrame({"shard": [shard], "n": [seen], "w": [params]})

            if learns:
                flat = averaged(data.mapInPandas(local_epoch, "shard long, n long, w array<double>"), shards, fan)
                cuts = np.cumsum([a.size for a in weights.values()])[:-1]
                weights = {k: part.reshape(a.shape) for (k, a), part in zip(weights.items(), np.split(flat, cuts))}
            if epochs_seen is not None:
                epochs_seen.append(weights)
            bw.unpersist()
    finally:
        data.unpersist()
    return weights


def epoch_losses(rows: DataFrame, x_cols: Sequence[str], y_cols: Sequence[str], epochs_seen: list[dict],
                 group: str) -> DataFrame:
    """(epoch, output, group, n, mse, mae) of a network as it stood after each
    epoch, in one pass over ``rows``; null targets are left out.

    Every task adds up the errors of its rows under all epochs' weights, so
    only a few sums for each of them are shuffled."""
    xs, ys = list(x_cols), list(y_cols)

    def errors(frames):
        for frame in frames:
            for value, part in frame.groupby(group):
                x, y = part[xs].to_numpy(float), part[ys].to_numpy(float)
                for epoch, w in enumerate(epochs_seen, start=1):
                    e = np.maximum(x @ w["w1"] + w["b1"], 0.0) @ w["w2"] + w["b2"] - y
                    yield pd.DataFrame({"epoch": epoch, "output": range(1, len(ys) + 1), group: value, "n": (~np.isnan(e)).sum(0),
                                        "squares": np.nansum(e * e, 0), "sizes": np.nansum(np.abs(e), 0)})

    columns = [F.col(c).cast("double").alias(c) for c in xs + ys]
    sums = rows.select(group, *columns).mapInPandas(
        errors, f"epoch int, output int, {group} {rows.schema[group].dataType.simpleString()}, n long, squares double, sizes double")
    total = F.nullif(F.sum("n"), F.lit(0))
    return sums.groupBy("epoch", "output", group).agg(
        F.sum("n").alias("n"), (F.sum("squares") / total).alias("mse"), (F.sum("sizes") / total).alias("mae"))


def network_outputs(weights: dict, inputs: Sequence[Column]) -> list[Column]:
    """The network's outputs as column expressions over ``inputs``."""
    w1, b1, w2, b2 = weights["w1"], weights["b1"], weights["w2"], weights["b2"]
    hidden = []
    for j in range(w1.shape[1]):
        z = F.lit(float(b1[j]))
        for i, x in enumerate(inputs):
            z = z + x * F.lit(float(w1[i, j]))
        hidden.append(F.greatest(z, F.lit(0.0)))
    outs = []
    for k in range(w2.shape[1]):
        o = F.lit(float(b2[k]))
        for j, h in enumerate(hidden):
            o = o + h * F.lit(float(w2[j, k]))
        outs.append(o)
    return outs


WEIGHT = "tensor string, i int, j int, value double"


def weight_rows(weights: dict) -> list[tuple]:
    """The network's parameters as rows (tensor, i, j, value)."""
    return [(name, i, j, float(x)) for name, arr in weights.items() for (i, j), x in np.ndenumerate(np.atleast_2d(arr))]


def weights_table(spark: SparkSession, weights: dict) -> DataFrame:
    return spark.createDataFrame(weight_rows(weights), WEIGHT)


def weights_from_table(table: DataFrame) -> dict:
    """Inverse of ``weights_table``; the table holds only the parameters."""
    return weights_from_rows(table.toPandas())


def weights_from_rows(pdf: pd.DataFrame) -> dict:
    out = {}
    for name, g in pdf.groupby("tensor"):
        arr = np.zeros((g["i"].max() + 1, g["j"].max() + 1))
        arr[g["i"].to_numpy(), g["j"].to_numpy()] = g["value"].to_numpy()
        out[name] = arr[0] if name in ("b1", "b2") else arr
    return out
