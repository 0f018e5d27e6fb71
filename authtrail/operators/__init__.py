"""DataFrame-to-DataFrame steps: per-address features, rules, model scoring and verdicts."""
