"""Customer grouping and segmentation, rating prediction and demand forecasting."""
