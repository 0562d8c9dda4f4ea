"""Entity resolution for duplicate people and products that exact natural key matching misses."""
