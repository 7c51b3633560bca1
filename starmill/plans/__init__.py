"""Pipelines that orchestrate steps from the other packages. These are the entry points for scheduled jobs."""
