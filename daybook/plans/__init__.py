"""Jobs that maintain warehouse tables and can be safely interrupted and rerun at any point."""
