"""First-stage fraud detection: a gradient-boosted tree classifier, trained and evaluated on a time-based split."""
