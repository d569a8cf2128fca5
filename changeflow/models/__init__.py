"""Models trained on change events: classification, clustering, forecasting and anomaly scoring."""
