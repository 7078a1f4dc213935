"""DataFrame operators: staging and quarantine, facts and indicators, summary,
data checks, profiles and approximate aggregates."""
