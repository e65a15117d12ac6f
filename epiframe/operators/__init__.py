"""DataFrame operators: projections, windows, aggregates, profiles and checks."""
