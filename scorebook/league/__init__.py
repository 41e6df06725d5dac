"""Cricket logic as DataFrame transformations: cleaning, reports, audits and scorecards."""
