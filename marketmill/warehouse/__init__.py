"""The bronze, silver and gold models that turn raw tables into a star schema."""
