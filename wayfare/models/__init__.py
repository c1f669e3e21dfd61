"""Machine learning models. Predictive models take a cutoff date and never train on later data."""
