"""Business jobs: mart views, the marts, replication, refresh and reconciliation."""
