"""Batch scoring: a trained classifier bundled with the artifacts needed to assign named segments without retraining."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.classification import Classifier
from tillroll.operators.scaling import RfmScaler
from tillroll.sources.tables import OutputFolder

BEST_MODEL = "best_model"


@dataclass(frozen=True)
class SegmentScorer:
    """Predicts named segments. ``names`` maps each ``cluster_no`` to its ``segment_name``.

    ``model_name`` is None if the training set was empty.
    """

    model_name: str | None
    classifier: Classifier
    scaler: RfmScaler
    names: DataFrame

    def score(self, rfm: DataFrame) -> DataFrame:
        """Add ``model_name``, the ``predicted`` cluster and its ``segment_name`` to unscaled RFM rows."""
        name_lookup = self.names.select(
            F.col("cluster_no").alias("predicted"), "segment_name"
        )
        scored = self.classifier.predict(self.scaler.transform(rfm)).join(
            name_lookup, "predicted", "left"
        )
        model_name = F.lit(self.model_name).cast("string").alias("model_name")
        return scored.select(*rfm.columns, model_name, "predicted", "segment_name")

    def save(self, folder: OutputFolder) -> None:
        """Write all artifacts as one output, so that readers never get a model and scaler from different runs."""

        def write_artifacts(path: str) -> None:
            artifacts = OutputFolder(folder.spark, path)
            self.classifier.save(artifacts)
            artifacts.write_all(
                scaler=self.scaler.to_table(folder.spark), cluster_names=self.names
            )

        folder.replace(BEST_MODEL, write_artifacts, model_name=self.model_name)

    @classmethod
    def load(cls, folder: OutputFolder) -> "SegmentScorer":
        """Load a scorer written by ``save``."""
        artifacts = OutputFolder(folder.spark, folder.location(BEST_MODEL))
        model_name = folder.record(BEST_MODEL)["model_name"]
        scaler = RfmScaler.from_table(artifacts.read("scaler"))
        return cls(
            model_name,
            Classifier.load(artifacts),
            scaler,
            artifacts.read("cluster_names"),
        )
