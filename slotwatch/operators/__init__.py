"""DataFrame -> DataFrame operators: roll-ups, samples, bands, votes, reports."""
