"""A click model that is fitted once, stored, and applied to rows that come later.

The stored folder holds the layout of the features, the category tokens that
have a flag, and the logistic model, so scoring needs nothing of the training rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from bidlens.ml.design import Design, feature_array, fit_design
from bidlens.ml.recipes import text_and_numbers


@dataclass(frozen=True)
class ClickPipeline:
    design: Design
    model: LogisticRegressionModel
    vocabulary: tuple[str, ...] = ()

    def score(self, rows: DataFrame, out: str = "score") -> DataFrame:
        """``rows`` with their click probability.

        A null number counts as 0; a text that no training row had sets no
        indicator, so no row is lost.  Works on streams too.
        """
        scored = self.model.transform(rows.withColumn("features", array_to_vector(feature_array(self.design))))
        return scored.select(*[scored[f"`{c.replace('`', '``')}`"] for c in rows.columns], vector_to_array("probability")[1].alias(out))

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        about = {"names": self.design.names, "n_numeric": self.design.n_numeric, "vocabulary": self.vocabulary}
        spark.createDataFrame([(json.dumps(about),)], "about string").coalesce(1).write.text(f"{path}/layout")
        self.model.write().save(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClickPipeline:
        about = json.loads(spark.read.text(f"{path}/layout").first()[0])
        return cls(Design(tuple(about["names"]), about["n_numeric"]), LogisticRegressionModel.load(f"{path}/model"), tuple(about["vocabulary"]))


def fit_feature_pipeline(features: DataFrame, vocabulary: tuple[str, ...] = (), penalty: float = 1e-4, max_iter: int = 200) -> ClickPipeline:
    """Fit on labelled rows of the feature table, with every column but ids, times and the label.

    Features are scaled to equal spread while fitting, as prices, days and flags
    differ by orders of magnitude.
    """
    columns = [f.name for f in features.schema if f.name != "auction_id" and not f.dataType.typeName().startswith("timestamp")]
    text, numbers = text_and_numbers(features.select(*[features[f"`{c.replace('`', '``')}`"] for c in columns]))
    design = fit_design(features, text, numbers)
    rows = features.select("label", array_to_vector(feature_array(design)).alias("features"))
    model = LogisticRegression(maxIter=max_iter, regParam=penalty, standardization=True, family="binomial").fit(rows)
    return ClickPipeline(design, model, tuple(vocabulary))
