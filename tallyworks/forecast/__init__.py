"""Demand forecasts and stock recommendations built from the weekly stock fact table."""
