"""Training, inference, explanation and persistence for churn, segmentation and forecast models."""
