"""Jobs that build and export the training log of daily health statistics and runs."""
