"""Column-level helpers shared by the operators: clocks, keys, JSON, latest rows."""
