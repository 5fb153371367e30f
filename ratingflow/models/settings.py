"""Hyperparameters of the boosted-tree rating model and their mapping to MLlib parameters."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters, with defaults tuned for star ratings.

    Rows are sampled within partitions, so the partition count affects the model just like the seed.
    ``partitions`` is a minimum; large inputs get more, based only on their row count. A positive
    ``stopping_fraction`` enables early stopping: that fraction of rows is held out, and boosting
    stops once a tree's relative improvement in their squared error is below ``stopping_tolerance``.
    """

    tree_count: int = 400
    max_depth: int = 20
    learning_rate: float = 0.02
    min_leaf_rows: int = 120
    row_fraction: float = 0.8
    feature_fraction: float = 0.5
    l2_penalty: float = 10.0
    l1_penalty: float = 0.5
    min_split_gain: float = 0.3
    seed: int = 42
    max_bins: int = 64
    partitions: int = 8
    stopping_fraction: float = 0.0
    stopping_tolerance: float = 1e-5

    def learner_parameters(self, training_rows: int) -> dict[str, object]:
        """Return the closest equivalent ``GBTRegressor`` parameters.

        * MLlib fits each tree to twice the residual, so its step size is half the learning rate.
        * It has no L1 or L2 leaf regularization. Both shrink leaf values, so the step size is
          scaled by the shrinkage they would apply to a minimum-size leaf with a one-star error.
        * It measures split gain per row, on the doubled residual. The threshold is converted using
          the root node's row count, so no split with enough total gain is rejected.
        * It samples features per node rather than per tree.
        * It gives the first tree full weight instead of starting from the mean, so the learning
          rate shrinks only the later trees.
        """
        shrinkage = (self.min_leaf_rows - self.l1_penalty) / (
            self.min_leaf_rows + self.l2_penalty
        )
        return {
            "lossType": "squared",
            "maxIter": self.tree_count,
            "maxDepth": self.max_depth,
            "stepSize": self.learning_rate / 2 * shrinkage,
            "minInstancesPerNode": self.min_leaf_rows,
            "subsamplingRate": self.row_fraction,
            "featureSubsetStrategy": str(float(self.feature_fraction)),
            "minInfoGain": 4 * self.min_split_gain / training_rows,
            "seed": self.seed,
            "maxBins": self.max_bins,
        }


# Maps each of the nine tuned settings to the MLlib parameter it affects.
MLLIB_PARAM_NAMES = {
    "tree_count": "maxIter",
    "max_depth": "maxDepth",
    "learning_rate": "stepSize",
    "min_leaf_rows": "minInstancesPerNode",
    "row_fraction": "subsamplingRate",
    "feature_fraction": "featureSubsetStrategy",
    "l2_penalty": "stepSize",
    "l1_penalty": "stepSize",
    "min_split_gain": "minInfoGain",
}

TUNED_SETTINGS = BoostingSettings()

# For experiments and smoke tests: a few shallow trees with a high learning rate capture most of the
# signal in 40 passes over the data, versus up to 8,000 with the tuned settings.
QUICK_SETTINGS = replace(
    TUNED_SETTINGS,
    tree_count=8,
    max_depth=5,
    learning_rate=0.45,
    feature_fraction=1.0,
    partitions=4,
)

PRESETS = {"tuned": TUNED_SETTINGS, "quick": QUICK_SETTINGS}
