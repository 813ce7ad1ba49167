"""sources of kelvinflow."""
