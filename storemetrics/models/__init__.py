"""Models trained on the shop's historical data: forecasting, propensity, recommendations, segmentation, categorization."""
