"""Batch jobs that combine operators and models and publish the results."""
