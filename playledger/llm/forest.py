"""An MLlib random forest flattened into arrays for batch inference on the executors."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from playledger.workspace import make_unique_path


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees in a binary random forest classifier. A leaf is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive_share: np.ndarray

    @classmethod
    def of(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> "Forest":
        """Save the model and read back its trees. Tree count and depth bound the data collected to the driver."""
        model_dir = make_unique_path(spark, "forest")
        model.save(model_dir)
        nodes = spark.read.parquet(f"{model_dir}/data").selectExpr(
            "treeID",
            "nodeData.id",
            "greatest(nodeData.split.featureIndex, 0)",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0)",
            "greatest(nodeData.leftChild - nodeData.id, 0)",
            "greatest(nodeData.rightChild - nodeData.id, 0)",
            "1 - nodeData.impurityStats[0] / aggregate(nodeData.impurityStats, 0D, (total, n) -> total + n)",
        )
        _, ids, feature, threshold, left_offset, right_offset, positive_share = map(
            np.array, zip(*sorted(nodes.collect()))
        )
        indices = np.arange(len(ids))
        return cls(
            indices[ids == 0],
            feature,
            threshold,
            indices + left_offset,
            indices + right_offset,
            positive_share,
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of ``features``, averaged over the trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        previous = None
        while not np.array_equal(nodes, previous):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            previous = nodes
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.positive_share[nodes].mean(axis=1)
