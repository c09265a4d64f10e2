"""Unsupervised clustering of reports and cluster evaluation."""
