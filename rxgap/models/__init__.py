"""Models for shortage risk scoring, imputation, segmentation and forecasting."""
