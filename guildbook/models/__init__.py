"""Models trained on the service's historical data. Each job scores data held out from training."""
