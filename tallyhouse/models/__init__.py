"""Models trained on transaction history with Spark."""
