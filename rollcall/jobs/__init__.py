"""Batch jobs. Each reads the warehouse, applies a plan, and publishes all of its changes in one commit."""
