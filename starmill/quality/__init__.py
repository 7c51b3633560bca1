"""Data quality tests, reconciliation and profiling. These report issues and never remove rows."""
