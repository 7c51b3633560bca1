"""The dimensional model: staging models, six dimensions, the fact tables and the denormalized wide table."""
