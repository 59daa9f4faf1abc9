"""Multi-step pipelines: the wide study table, persisted and resumable study runs, and incremental loads."""
