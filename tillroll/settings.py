"""User-configurable analysis settings, with defaults and validation."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

SEED = 42
TOP_N = 10
CLUSTERS = 3
TEST_FRACTION = 0.2
HORIZON_DAYS = 30


def validate_count(name: str, value: int, min_value: int) -> None:
    """Raise ``ValueError`` unless ``value`` is an integer of at least ``min_value``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < min_value:
        raise ValueError(
            f"{name} must be a whole number of at least {min_value}, got {value!r}"
        )


def validate_fraction(name: str, value: float) -> None:
    """Raise ``ValueError`` unless ``value`` is a float strictly between 0 and 1."""
    if not isinstance(value, float) or not 0 < value < 1:
        raise ValueError(f"{name} must lie strictly between 0 and 1, got {value!r}")


def get_positive_int_conf(spark: SparkSession, key: str, default: int) -> int:
    """Read and validate a positive integer from the session configuration."""
    value = int(spark.conf.get(key, str(default)))
    validate_count(key, value, 1)
    return value


@dataclass(frozen=True)
class AnalysisSettings:
    """Settings for the full analysis, validated on construction before any data is read."""

    clusters: int = CLUSTERS
    test_fraction: float = TEST_FRACTION
    horizon: int = HORIZON_DAYS

    def __post_init__(self) -> None:
        validate_count("clusters", self.clusters, 2)
        validate_fraction("test_fraction", self.test_fraction)
        validate_count("horizon", self.horizon, 1)
