"""Column expressions: timestamps, tolerant JSON lookup, level codes and labels."""
