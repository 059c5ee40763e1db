"""Models trained on current bars. Training and scoring both run on the cluster."""
