"""DataFrame-to-DataFrame models: staging, rollups, marts, metrics, analytics and checks."""
