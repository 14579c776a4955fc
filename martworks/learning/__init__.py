"""ML jobs on order history: segmentation, risk, forecasts, basket analysis and recommendations."""
