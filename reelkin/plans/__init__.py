"""Jobs that read persisted inputs, chain operators and persist the outputs."""
