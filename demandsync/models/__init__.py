"""Forecasts and fitted models. Fitting is distributed; the driver collects only coefficients."""
