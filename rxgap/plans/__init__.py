"""Multi-step jobs that publish their results to a warehouse."""
