"""Statement pipeline steps, each exposed as a standalone job over full tables."""
