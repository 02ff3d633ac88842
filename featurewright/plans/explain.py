"""Why a home gets its price: what each of its columns adds to or takes from the predicted log price."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.columns import col_of
from featurewright.plans.model import load_price_model, train_on_homes
from featurewright.sources.tables import homes_to_price
from featurewright.workspace import run_folder, write_table

BASE, PREDICTED = "__base", "__predicted"


class ForestPaths:
    """The nodes of a saved forest as arrays, one row per tree. A leaf is its own child, so that all rows take the same number of steps."""

    def __init__(self, nodes: DataFrame):
        """``nodes`` is the node table of a saved tree ensemble; its size depends on the model's settings, not on the data."""
        rows = nodes.select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
                            F.col("nodeData.split.featureIndex").alias("feature"),
                            F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("limit")).toPandas()
        shape = rows["treeID"].max() + 1, rows["id"].max() + 1
        tree, node = rows["treeID"].to_numpy(), rows["id"].to_numpy()
        leaf = rows["leftChild"].to_numpy() < 0
        self.value, self.limit = np.zeros(shape), np.zeros(shape)
        self.left, self.right, self.feature = (np.zeros(shape, np.int64) for _ in range(3))
        self.value[tree, node] = rows["prediction"]
        self.limit[tree, node] = np.where(leaf, 0, rows["limit"])
        self.feature[tree, node] = np.where(leaf, 0, rows["feature"])
        self.left[tree, node] = np.where(leaf, node, rows["leftChild"])
        self.right[tree, node] = np.where(leaf, node, rows["rightChild"])

    def effects(self, rows: np.ndarray, column: np.ndarray) -> np.ndarray:
        """For each row the change of the mean at every split on its way, summed by the split's column and averaged over the trees.

        ``column`` gives the column of each feature, as a number from 0.
        """
        every, out = np.arange(len(rows)), np.zeros((len(rows), column.max() + 1))
        for value, limit, left, right, feature in zip(self.value, self.limit, self.left, self.right, self.feature):
            node = np.zeros(len(rows), np.int64)
            while True:
                below = np.where(rows[every, feature[node]] <= limit[node], left[node], right[node])
                if (below == node).all():
                    break
                out[every, column[feature[node]]] += value[below] - value[node]
                node = below
        return out / len(self.value)


def explain_rows(wide: DataFrame, key: str, features: Sequence[str], columns: Sequence[str], forest: ForestPaths) -> DataFrame:
    """``(key, column_name, effect)`` for prepared rows: an effect for each column, :data:`BASE` and :data:`PREDICTED`, their sum.

    ``columns`` names the source column of each of ``features``.
    """
    names = list(dict.fromkeys(columns))
    column = np.array([names.index(c) for c in columns])
    base = float(forest.value[:, 0].mean())

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            effects = forest.effects(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]), column)
            effects = np.column_stack([effects, np.full(len(effects), base), base + effects.sum(axis=1)])
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0).take(pa.array(np.repeat(np.arange(len(effects)), effects.shape[1]))),
                "column_name": pa.array([*names, BASE, PREDICTED] * len(effects), pa.string()), "effect": effects.reshape(-1)})

    kind = wide.schema[key].dataType.simpleString()
    return wide.select(col_of(key), *map(col_of, features)).mapInArrow(explain, f"id {kind}, column_name string, effect double")


def explain_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, column_name, effect)`` in log price for every home to price, from the saved price model."""
    out = run_folder(spark, "explain_prices")
    train_on_homes(spark, tables_dir, out)
    fit, model = load_price_model(spark, out)
    forest = ForestPaths(spark.read.parquet(f"{out}/model/stages/1_{model.stages[1].uid}/data"))
    sources = {i.name: i.column for i in fit.indicators}
    wide = fit.transform(homes_to_price(spark, tables_dir), with_target=False)
    return write_table(explain_rows(wide, fit.key, fit.kept, [sources.get(f, f) for f in fit.kept], forest), f"{out}/effects")
