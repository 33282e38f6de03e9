"""Models trained on the position history: prediction, clustering, anomaly detection and route geometry."""
