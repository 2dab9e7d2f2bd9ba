"""Column-level building blocks: strict date parsing and the metric formulas."""
