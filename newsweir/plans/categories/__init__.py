"""Views, rule maintenance and time series for the research categories."""
