"""Reports for dashboards and analysts. They take typed arguments and return DataFrames."""
