"""Multi-step pipelines that turn raw logs into stored results and update tables incrementally."""
