"""Epidemiological analyses of the cohort: outcomes, rates, associations and sampling."""
