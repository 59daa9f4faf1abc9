"""Statistical models of hemorrhage. Row-level data stays in Spark; only fixed-size aggregates are collected."""
