"""Cleaning, profiling and forecasting of hourly road-traffic counts on Spark."""
