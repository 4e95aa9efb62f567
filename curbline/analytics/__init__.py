"""Warehouse analytics: dashboard reports and demand, enforcement and geospatial analyses."""
