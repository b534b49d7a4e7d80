"""DataFrame -> DataFrame steps of the audit: cleaning, flags, verdicts, scorecards, volume, model, sampling."""
