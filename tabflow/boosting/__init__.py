"""Gradient-boosted trees with logistic loss: training, tuning and scoring."""
