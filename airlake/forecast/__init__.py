"""Six-hour AQI forecasting: scaling statistics, training, scoring, storage."""
