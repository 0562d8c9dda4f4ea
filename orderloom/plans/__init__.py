"""Job entry points for a scheduler. Each job runs several steps and publishes their tables atomically."""
