"""Medallion pipeline: ingested text (raw), typed rows (silver), and features and rule results (gold)."""
