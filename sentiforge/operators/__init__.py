"""DataFrame operators: versions, corpus preparation, features, models, reports."""
