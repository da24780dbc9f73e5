"""Machine learning on incidents: classification, forecasting, clustering and anomaly detection."""
