"""HTML element searches over stored web pages."""
