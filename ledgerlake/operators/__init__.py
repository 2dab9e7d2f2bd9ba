"""DataFrame operators: landing, annual resolution, gap filling, registry, checks,
fetch-log analysis, history and studies.  Each takes and returns DataFrames."""
