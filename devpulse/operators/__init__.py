"""DataFrame -> DataFrame models: staging, marts, KPIs, checks and analyses."""
