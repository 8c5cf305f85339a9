"""Training, storage, serving and explainability for the forecasting models."""
