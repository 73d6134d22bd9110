"""Model evaluation, calibration and training with hand-labelled trails."""
