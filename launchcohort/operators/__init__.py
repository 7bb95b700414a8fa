"""DataFrame-to-DataFrame steps: normalisation, cohort building, reports and audits."""
