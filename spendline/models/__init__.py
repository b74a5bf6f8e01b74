"""Prediction, segmentation and explanation models trained on the documents.

Per-vendor and per-material effects are stored in tables that Spark joins, not as coefficients, so
model size doesn't grow with the number of vendors or materials. Results are deterministic.
"""

from datetime import date

# Models train on documents before this date unless the caller overrides it.
TRAINING_CUTOFF = date(2025, 1, 1)

# Round scores to this many decimals to mask differences from floating-point summation order.
SCORE_DECIMALS = 6
