"""Business reports built from the warehouse tables."""
