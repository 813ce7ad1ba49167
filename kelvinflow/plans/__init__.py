"""plans of kelvinflow."""
