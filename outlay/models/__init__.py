"""Models trained on payments. State that scales with the supplier count is stored in tables."""
