"""Order-value model: feature engineering, ridge regression and model registry."""
