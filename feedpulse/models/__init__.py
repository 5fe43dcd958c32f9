"""NumPy time series models that Spark tasks apply to batches of pre-aggregated series."""
