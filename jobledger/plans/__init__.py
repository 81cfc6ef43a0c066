"""Query plans: staging, star schema, metrics, quality checks, alerts and access scopes."""
