"""Spark ML training and inference for user and entry models."""
