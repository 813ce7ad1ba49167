"""streaming of kelvinflow."""
