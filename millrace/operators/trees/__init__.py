"""Random forests and gradient-boosted trees on MLlib: training, tuning, feature ranking and drift detection."""
