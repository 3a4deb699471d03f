"""DataFrame -> DataFrame steps: selection, tags, text, features and the model."""
