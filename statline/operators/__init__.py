"""Reusable DataFrame operators: statistics, tests, sampling, models, graphs and time."""
