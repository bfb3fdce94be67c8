"""Models learned from the data: record matching and shipping lags."""
