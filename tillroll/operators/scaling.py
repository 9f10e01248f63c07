"""RFM feature scaling: each measure is log-transformed, then standardised."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import RFM_FEATURES, RFM_MEASURES, require_columns
from tillroll.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class RfmScaler:
    """Scales recency, frequency and monetary using the mean and population standard deviation of ln(1 + value).

    MLlib's scaler is not used because it divides by the sample standard deviation.
    """

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, rfm: DataFrame) -> "RfmScaler":
        """Fit the scaler in a single pass. A constant measure gets a standard deviation of exactly 0."""
        require_columns(rfm, *RFM_MEASURES)
        log_cols = [F.log1p(measure) for measure in RFM_MEASURES]
        means, stddevs = rfm.agg(
            F.array(*(F.coalesce(F.avg(col), F.lit(0.0)) for col in log_cols)),
            F.array(
                *(
                    F.when(F.min(col) < F.max(col), F.stddev_pop(col)).otherwise(0.0)
                    for col in log_cols
                )
            ),
        ).first()
        return cls(tuple(means), tuple(stddevs))

    def transform(self, rfm: DataFrame) -> DataFrame:
        """Add ``recency_z``, ``frequency_z`` and ``monetary_z``; a zero-variance measure is scaled to 0."""
        require_columns(rfm, *RFM_MEASURES)
        scaled_cols = [
            (F.log1p(measure) - mean) / stddev if stddev else F.lit(0.0)
            for measure, mean, stddev in zip(
                RFM_MEASURES, self.means, self.deviations, strict=True
            )
        ]
        return rfm.withColumns(dict(zip(RFM_FEATURES, scaled_cols, strict=True)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the scaler to a DataFrame with one row per measure."""
        rows = zip(RFM_MEASURES, self.means, self.deviations, strict=True)
        return create_small_dataframe(
            spark, rows, "measure string, mean double, deviation double"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "RfmScaler":
        """Restore a scaler from the output of ``to_table``."""
        by_measure = {row.measure: row for row in table.collect()}
        rows = [by_measure[measure] for measure in RFM_MEASURES]
        return cls(
            tuple(row.mean for row in rows), tuple(row.deviation for row in rows)
        )


def standardise(rfm: DataFrame) -> DataFrame:
    """Fit a scaler on ``rfm`` and add the scaled features to it."""
    return RfmScaler.fit(rfm).transform(rfm)
