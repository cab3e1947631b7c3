"""Models trained on purchase history: failure risk, hourly load forecasting and anomaly detection."""
