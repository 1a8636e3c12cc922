"""Models fitted on Spark. Predictive models are evaluated on held-out data."""
