"""Models trained on cleaned reviews. Predictive models report their metrics alongside a naive baseline."""
