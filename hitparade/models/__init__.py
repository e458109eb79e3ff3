"""Models trained on log data: forecasting, clustering, classification, templates and anomalies."""
