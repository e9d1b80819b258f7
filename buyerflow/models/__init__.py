"""Predictive models for customer behaviour and sales.

The forecasts are backtests: they hold out the end of the window, train only on data available
before it, and return the actual outcome alongside each prediction. Pass a window that ends in the
future to get predictions for future months.
"""
