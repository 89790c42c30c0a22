"""Multi-step plans that write layers: backfills, feature branch, whole datamart run."""
