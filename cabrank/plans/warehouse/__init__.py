"""External, partitioned, clustered and nested warehouse tables, and their maintenance."""
