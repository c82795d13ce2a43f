"""Per-athlete analyses of the training log."""
