"""Plans built from the operators: warehouse load, reports, shared views, the
end-to-end refresh and the per-query jobs."""
