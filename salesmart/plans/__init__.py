"""Model wiring and multi-step jobs: full refresh, gated refresh, incremental
refresh and merges."""
