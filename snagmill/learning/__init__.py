"""Models trained on labelled reports for text classification, repair time prediction and anomaly detection."""
