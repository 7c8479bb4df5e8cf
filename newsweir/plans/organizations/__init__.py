"""Organization analytics: time series, associated persons and co-occurrence networks."""
