"""Sales analytics on invoice lines with Spark: cleaning, reporting, customer segmentation, forecasting and pricing."""

__version__ = "0.1.0"
