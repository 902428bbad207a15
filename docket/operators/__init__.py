"""DataFrame operators of the back-office jobs."""
