"""Generic DataFrame operators with no enrollment-specific logic. All of them tolerate heavily skewed keys."""
