"""Models trained on past reconciliations or directly on the candidate pairs."""
