"""Models for forecasting, segmentation, return scoring, categorisation and recommendations."""
