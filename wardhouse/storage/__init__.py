"""Parquet storage on the cluster's shared file system."""
