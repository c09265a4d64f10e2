"""Feature extraction, duplicate detection, classification and upload sanitization for evidence images."""
