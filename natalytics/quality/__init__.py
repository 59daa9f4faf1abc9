"""Data quality audits that check whether the source tables and site codes can support the study."""
