"""Training and prediction for the forecasting models."""
