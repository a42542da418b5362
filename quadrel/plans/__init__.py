"""Domain jobs. Each package's ``queries`` module exposes them as functions taking a session and a data directory."""
