"""The weighted corpus and the models fitted on it."""
