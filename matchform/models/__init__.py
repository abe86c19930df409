"""Expected-goals models: train/test splitting, preprocessing, training, evaluation and persistence."""
