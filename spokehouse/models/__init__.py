"""Models trained on order lines: segmentation, churn, demand forecasting and recommendations."""
