"""Models for imputing missing listing values and forecasting, each evaluated on held-out data."""
