"""Models trained on the archive: a classifier, outlier scores, host roles and forecasts."""
