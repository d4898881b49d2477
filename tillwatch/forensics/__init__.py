"""Second-stage fraud detection: combine statistics over a scored window with model scores to produce decisions."""
