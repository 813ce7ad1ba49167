"""sinks of kelvinflow."""
