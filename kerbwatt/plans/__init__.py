"""Model pipelines composed from the operators, and the jobs that persist or publish their results."""
