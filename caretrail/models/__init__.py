"""Training, evaluating and applying the risk models."""
