"""Pipelines that chain the operators and keep stored tables and models up to date."""
