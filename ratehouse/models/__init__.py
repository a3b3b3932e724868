"""Approximate queries and models: sketches, rate forecasts, risk classes and anomaly scores."""
