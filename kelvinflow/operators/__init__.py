"""operators of kelvinflow."""
