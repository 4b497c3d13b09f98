"""Models trained on order lines: return risk, segmentation, demand and recommendations."""
