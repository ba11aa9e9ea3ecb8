"""Batch jobs, from raw table cleaning to forecast evaluation."""
