"""Batch jobs. Each composes operators, writes warehouse tables and is safe to rerun."""
