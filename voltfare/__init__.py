"""Demand forecasting and dynamic tariffs for vehicle charging networks, on Spark."""
