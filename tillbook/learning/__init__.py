"""Machine learning on the published tables: segments, risk scores, forecasts, recommendations, anomalies and rules."""
