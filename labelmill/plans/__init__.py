"""End-to-end jobs, from source to sink, and the configuration that selects which one to run."""
