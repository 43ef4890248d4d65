"""DataFrame-to-DataFrame operators: record cutting, validation, storage, features and summaries."""
