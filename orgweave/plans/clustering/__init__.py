"""Entity resolution jobs that group master rows into organisations."""
