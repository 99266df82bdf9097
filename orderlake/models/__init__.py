"""Machine learning models trained on order lines. Training and scoring both run on the cluster."""
