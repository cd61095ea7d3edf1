"""The tip model: features, training, tuning, evaluation, explanation and serving."""
