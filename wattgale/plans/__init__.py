"""Jobs that compose operators and decide which intermediate results are materialised."""
