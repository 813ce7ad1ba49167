"""functions of kelvinflow."""
