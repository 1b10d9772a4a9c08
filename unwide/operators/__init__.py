"""DataFrame operators. All use null-safe equality and exact string comparison."""
