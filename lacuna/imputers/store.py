"""Fitted imputers persisted as parameter tables and reloaded.

A model is stored as Parquet rows (kind, name, shape, values): the kind of model, a
parameter name, its array shape and its values flattened. Models hold statistics or
coefficients, never rows, so the table is small whatever the data size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lacuna.imputers.mice import LinearChainModel
from lacuna.imputers.simple import FillModel, MinMaxModel

SCHEMA = "kind string, name string, shape array<int>, values array<double>"


def model_rows(model) -> list[tuple]:
    if isinstance(model, FillModel):
        return [(f"fill:{model.strategy}", c, [1] if v is not None else [0],
                 [float(v)] if v is not None else []) for c, v in model.values.items()]
    if isinstance(model, MinMaxModel):
        return [("minmax", c, [2] if model.mins[c] is not None else [0],
                 [float(model.mins[c]), float(model.maxs[c])] if model.mins[c] is not None else [])
                for c in model.mins]
    if isinstance(model, LinearChainModel):
        rows = [("linear_chain", f"feature:{i}:{c}", [0], []) for i, c in enumerate(model.features)]
        return rows + [("linear_chain", name, list(getattr(model, name).shape),
                        [float(x) for x in getattr(model, name).ravel()]) for name in ("center", "order", "weights")]
    raise TypeError(f"cannot store {type(model).__name__}")


def save_model(spark: SparkSession, model, path: str) -> None:
    spark.createDataFrame(model_rows(model), SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str):
    rows = spark.read.parquet(path).collect()
    kind = rows[0]["kind"] if rows else ""
    if kind.startswith("fill:"):
        values = {r["name"]: (r["values"][0] if r["values"] else None) for r in rows}
        return FillModel(kind.split(":", 1)[1], values, list(values))
    if kind == "minmax":
        return MinMaxModel({r["name"]: (r["values"][0] if r["values"] else None) for r in rows},
                           {r["name"]: (r["values"][1] if r["values"] else None) for r in rows})
    if kind == "linear_chain":
        feats = sorted((int(r["name"].split(":")[1]), r["name"].split(":", 2)[2])
                       for r in rows if r["name"].startswith("feature:"))
        features = [c for _, c in feats]
        arrays = {r["name"]: np.array(r["values"], np.float64).reshape(r["shape"])
                  for r in rows if not r["name"].startswith("feature:")}
        return LinearChainModel(features, arrays["center"], arrays["order"].astype(np.int64), arrays["weights"])
    raise ValueError(f"no stored model at {path}")


def reload_and_compare(spark: SparkSession, model, df: DataFrame, path: str) -> DataFrame:
    """Fill ``df`` with the model and with its reloaded copy; ``same`` marks equal cells."""
    from pyspark.sql import functions as F

    from lacuna.operators.reshape import to_long
    save_model(spark, model, path)
    again = load_model(spark, path)
    feats = list(getattr(model, "features", None) or list(model.values))
    a = to_long(model.transform(df), ["subject_id"], feats, "value")
    b = to_long(again.transform(df), ["subject_id"], feats, "reloaded")
    return a.join(b, ["subject_id", "feature"]).withColumn(
        "same", F.col("value").eqNullSafe(F.col("reloaded")))
