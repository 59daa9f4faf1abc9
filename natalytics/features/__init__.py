"""Feature tables for the study: pre-delivery predictors and post-delivery outcomes."""
