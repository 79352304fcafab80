"""Anomaly scores, agent risk and KPI forecasts."""
