"""PCA projection of customers onto the first two principal components of the RFM features."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import RFM_FEATURES, require_columns

COMPONENTS = ("pc1", "pc2")
# Variances and differences between loadings below these tolerances are treated as floating-point error.
_VARIANCE_TOLERANCE = 1e-12
_LOADING_TOLERANCE = 1e-9


def with_pca_coordinates(scaled_df: DataFrame) -> DataFrame:
    """Add ``pc1`` and ``pc2`` to centred features. Spark computes the 3 x 3 covariance matrix; NumPy decomposes it."""
    require_columns(scaled_df, *RFM_FEATURES)
    covariance_row = scaled_df.agg(
        *(F.covar_pop(a, b) for a in RFM_FEATURES for b in RFM_FEATURES)
    ).first()
    covariance = np.array([entry or 0.0 for entry in covariance_row]).reshape(
        len(RFM_FEATURES), -1
    )
    coordinates = {
        name: sum(
            F.col(feature) * loading
            for feature, loading in zip(RFM_FEATURES, component.tolist(), strict=True)
        )
        for name, component in zip(
            COMPONENTS, compute_principal_components(covariance), strict=False
        )
    }
    return scaled_df.withColumns(coordinates)


def compute_principal_components(covariance: np.ndarray) -> list[np.ndarray]:
    """Return unit eigenvectors by descending variance, signed so the first loading of largest magnitude is positive.

    Components with no variance are returned as zero vectors.
    """
    variances, eigenvectors = np.linalg.eigh(covariance)
    components = []
    for variance, vector in zip(variances[::-1], eigenvectors.T[::-1], strict=True):
        max_index = np.argmax(
            np.abs(vector) >= np.abs(vector).max() - _LOADING_TOLERANCE
        )
        components.append(
            vector * np.sign(vector[max_index])
            if variance > _VARIANCE_TOLERANCE
            else np.zeros_like(vector)
        )
    return components
