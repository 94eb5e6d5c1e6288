"""Models trained on event data. Predictive models report accuracy against a simple baseline."""
